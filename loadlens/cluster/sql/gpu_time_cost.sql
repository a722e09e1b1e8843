WITH poll_costs AS (
    SELECT job_id, coalesce(running_servers, 0) * date_diff(
        'microsecond', ts, lead(ts, 1, ts) OVER (PARTITION BY job_id ORDER BY ts, poll_id)
    ) / 1e6 AS cost
    FROM known_polls
    LEFT JOIN running_counts USING (poll_id, job_id, ts)
)
SELECT run_id, sequence, repetition,
    count(*) AS jobs,
    sum(cost) AS gpu_seconds,
    sum(client_jobs.n_clients::BIGINT * request_count)::BIGINT AS requests,
    1000 * gpu_seconds / nullif(requests, 0) AS gpu_seconds_per_1000
FROM client_jobs
JOIN expand_plan USING (run_id, sequence, repetition, phase_no)
JOIN job_completion USING (job_id)
JOIN (SELECT job_id, sum(cost) AS cost FROM poll_costs GROUP BY ALL) USING (job_id)
WHERE status = 'succeeded'
GROUP BY run_id, sequence, repetition
