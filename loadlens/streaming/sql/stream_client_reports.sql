SELECT job_id, pod_name, run_id, sequence, repetition, mode, n_clients, n_servers,
    figures.* EXCLUDE (job_id, pod_name)
FROM extract_client_report AS figures
JOIN client_jobs USING (job_id)
