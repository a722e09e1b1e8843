SELECT *, coalesce(succeeded, 0) = n_clients OR coalesce(failed, 0) >= n_clients AS ends_job
FROM (SELECT DISTINCT * FROM job_polls)
JOIN client_jobs USING (job_id)
