SELECT poll_id, job_id, polls.ts, job_name, created_at, pod_name, phase, labels
FROM (SELECT DISTINCT ON (poll_id, pod_name) * FROM pod_snapshots)
LEFT JOIN (SELECT DISTINCT * FROM job_polls) AS polls USING (poll_id)
LEFT JOIN client_jobs USING (job_id)
