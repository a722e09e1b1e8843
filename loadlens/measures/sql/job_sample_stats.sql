SELECT job_id,
    coalesce(envoy_overhead_n, 0) AS envoy_overhead_n,
    coalesce(gpu_util_n, 0) AS gpu_util_n,
    envoy_overhead_avg, envoy_overhead_std, gpu_util_avg, gpu_util_std
FROM client_jobs
LEFT JOIN polled_job_stats USING (job_id)
