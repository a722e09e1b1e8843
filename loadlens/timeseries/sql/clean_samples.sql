SELECT namespace, metric, label_set, ts,
    max(value) AS value,
    count(*) AS deliveries,
    min(received_at) AS first_received_at,
    max(release) AS release, max(pod) AS pod, max(gpu) AS gpu, max(listener) AS listener,
    bool_or(is_counter) AS is_counter
FROM labelled_rows
WHERE isfinite(value)
GROUP BY namespace, metric, label_set, ts
