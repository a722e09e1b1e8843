SELECT job_id, namespace, run_id, sequence, repetition, phase_no, mode, n_clients, n_servers,
    count(*) AS reports,
    avg(avg_latency_us) / 1000 AS latency_ms,
    sum(throughput_ips) AS throughput_ips,
    max(p99_latency_us) / 1000 AS worst_p99_ms
FROM job_reports
GROUP BY ALL
