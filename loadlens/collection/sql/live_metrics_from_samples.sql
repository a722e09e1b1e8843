SELECT poll_id, job_id, run_id, sequence, repetition, ts, window_end,
    coalesce(running_clients, 0) AS running_clients,
    coalesce(running_servers, 0) AS running_servers,
    envoy_overhead, gpu_util, total_latency
FROM recomputed_polls
LEFT JOIN running_counts USING (poll_id, job_id, ts)
WHERE kept
