WITH signs AS (
    SELECT job_id, ts AS silent_since,
        coalesce(lead(ts) OVER (PARTITION BY job_id ORDER BY ts), (SELECT max(ts) FROM job_polls))
            AS silent_until
    FROM (SELECT job_id, ts FROM job_polls UNION SELECT job_id, created_at FROM client_jobs)
),
stalls AS (
    SELECT job_id, min(silent_since) AS silent_since
    FROM signs
    JOIN job_completion USING (job_id)
    WHERE silent_until > silent_since + INTERVAL 30 SECOND
        AND (finished_at IS NULL OR finished_at > silent_since)
    GROUP BY job_id
)
SELECT DISTINCT ON (stalls.job_id) stalls.job_id, run_id, silent_since,
    coalesce(succeeded, 0) AS succeeded, coalesce(failed, 0) AS failed
FROM stalls
JOIN client_jobs USING (job_id)
LEFT JOIN job_polls AS poll ON poll.job_id = stalls.job_id AND ts <= silent_since
ORDER BY ts DESC, poll_id DESC
