SELECT job_id, pod_name, run_id, sequence, repetition, phase_no, mode, n_clients, n_servers,
    figures.* EXCLUDE (job_id, pod_name),
    envoy_overhead_avg, envoy_overhead_std, gpu_util_avg, gpu_util_std
FROM extract_client_report AS figures
JOIN client_jobs USING (job_id)
JOIN job_sample_stats USING (job_id)
WHERE job_id IN (SELECT job_id FROM known_polls WHERE ends_job)
