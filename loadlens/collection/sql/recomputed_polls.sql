SELECT polls.*, envoy_overhead, gpu_util, total_latency,
    mode <> 'autoscaled' OR list_count([envoy_overhead, gpu_util, total_latency]) = 3 AS kept
FROM (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts) AS window_end FROM known_polls WHERE NOT ends_job
) AS polls
LEFT JOIN window_overhead USING (namespace, window_end)
LEFT JOIN window_gpu_util USING (namespace, window_end)
LEFT JOIN window_total_latency USING (namespace, window_end)
