SELECT *,
    mode <> 'autoscaled' OR list_count([envoy_overhead, gpu_util, total_latency]) = 3 AS kept
FROM known_polls
LEFT JOIN poll_measures USING (job_id, poll_id)
WHERE NOT ends_job
