SELECT *
FROM extract_client_report
JOIN client_jobs USING (job_id)
WHERE avg_latency_us > 0
