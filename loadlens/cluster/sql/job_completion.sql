WITH deciding AS (
    SELECT job_id, ts, succeeded, failed, ends_job, count(*) OVER (PARTITION BY job_id) AS polls
    FROM known_polls
    QUALIFY row_number() OVER (
        PARTITION BY job_id
        ORDER BY CASE WHEN ends_job THEN (ts, poll_id) END NULLS LAST, ts DESC, poll_id DESC
    ) = 1
)
SELECT job_id,
    CASE
        WHEN ts IS NULL THEN 'unpolled'
        WHEN NOT ends_job THEN 'incomplete'
        WHEN coalesce(succeeded, 0) = n_clients THEN 'succeeded'
        ELSE 'failed'
    END AS status,
    coalesce(succeeded, 0) AS succeeded,
    coalesce(failed, 0) AS failed,
    CASE WHEN ends_job THEN ts END AS finished_at,
    date_diff('microsecond', created_at, finished_at) / 1e6 AS duration_s,
    coalesce(polls, 0) AS polls
FROM client_jobs
LEFT JOIN deciding USING (job_id)
