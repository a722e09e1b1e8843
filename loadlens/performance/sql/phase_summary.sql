SELECT run_id, sequence, phase_no,
    count(*) AS repetitions,
    avg(latency_ms) AS latency_ms_mean,
    stddev_samp(latency_ms) AS latency_ms_std,
    avg(throughput_ips) FILTER (isfinite(throughput_ips)) AS throughput_mean,
    stddev_samp(throughput_ips) FILTER (isfinite(throughput_ips)) AS throughput_std,
    avg(gpu_util_avg) FILTER (isfinite(gpu_util_avg)) * 100 AS gpu_util_percent
FROM job_performance
JOIN job_sample_stats USING (job_id)
GROUP BY ALL
