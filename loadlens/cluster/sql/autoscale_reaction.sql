SELECT job_id,
    first(servers ORDER BY ts, poll_id) AS first_servers,
    max(servers) AS peak_servers,
    last(servers ORDER BY ts, poll_id) AS last_servers,
    count(*) FILTER (servers > servers_before) AS ups,
    count(*) FILTER (servers < servers_before) AS downs,
    min(age_s) FILTER (servers > servers_before) AS first_up_s,
    first(age_s ORDER BY servers DESC, ts) AS peak_s
FROM (
    SELECT job_id, ts, poll_id, running_servers AS servers,
        lag(running_servers) OVER (PARTITION BY job_id ORDER BY ts, poll_id) AS servers_before,
        date_diff('microsecond', created_at, ts) / 1e6 AS age_s
    FROM running_counts
    JOIN client_jobs USING (job_id)
    WHERE mode = 'autoscaled'
)
GROUP BY job_id
