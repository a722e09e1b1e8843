SELECT namespace, run_name, sequence,
    CASE
        WHEN starts_with(sequence, 'fixed_') THEN 'fixed'
        WHEN sequence = 'autoscaled' THEN 'autoscaled'
        ELSE 'other'
    END AS family,
    CASE WHEN family = 'fixed'
        THEN coalesce(try_cast(regexp_extract(sequence, 'fixed_([0-9]+)', 1) AS INT), 0)
    END AS n_servers,
    coalesce(label, sequence) AS label, skipped_files, coalesce(repetitions, 0) AS repetitions,
    avg_latency_ms_mean, avg_latency_ms_std, gpu_util_percent_mean, gpu_util_percent_std,
    coalesce(panel_points, 0) AS panel_points, x_min, y_max AS latency_y_max,
    1.2 * max(avg_latency_ms_mean) OVER (PARTITION BY namespace, run_name) AS x_max
FROM (
    SELECT namespace, run_name, sequence, count(*) FILTER (status <> 'ok') AS skipped_files
    FROM audit_result_files
    WHERE kind <> 'other'
    GROUP BY ALL
)
LEFT JOIN summarise_result_folders USING (namespace, run_name, sequence)
LEFT JOIN (
    SELECT namespace, run_name, sequence, count(*) AS panel_points FROM timeline_panels GROUP BY ALL
) USING (namespace, run_name, sequence)
LEFT JOIN (FROM panel_bounds WHERE panel = 'latency_ms') USING (namespace, run_name, sequence)
LEFT JOIN sequence_labels USING (sequence)
