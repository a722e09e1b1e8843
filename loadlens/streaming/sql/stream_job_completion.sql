SELECT job_id, status, succeeded, failed, finished_at, last_poll_at
FROM job_completion
JOIN (SELECT job_id, max(ts) AS last_poll_at FROM job_polls GROUP BY ALL) USING (job_id)
