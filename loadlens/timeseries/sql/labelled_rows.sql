SELECT *,
    coalesce(array_to_string([
        entry.key || '=' || entry.value FOR entry IN list_sort(map_entries(labels))
        IF entry.value <> ''
    ], ','), '') AS label_set,
    nullif(labels['release'], '') AS release,
    nullif(labels['pod'], '') AS pod,
    nullif(labels['gpu'], '') AS gpu,
    labels['envoy_http_conn_manager_prefix'] AS listener,
    ends_with(metric, '_sum') OR ends_with(metric, '_count') AS is_counter
FROM metric_samples
