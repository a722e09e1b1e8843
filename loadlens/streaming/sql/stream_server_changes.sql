SELECT poll_id, run_id, ts,
    lag(running_servers) OVER (PARTITION BY run_id ORDER BY ts, poll_id) AS servers_before,
    running_servers AS servers_after
FROM running_counts
JOIN client_jobs USING (job_id)
QUALIFY servers_before <> servers_after
