SELECT *,
    first(n_servers) OVER same_load AS base_servers,
    throughput_ips / first(throughput_ips) OVER same_load AS speedup,
    speedup * base_servers / n_servers AS efficiency
FROM (
    SELECT namespace, n_clients, n_servers, count(*) AS jobs, avg(throughput_ips) AS throughput_ips
    FROM job_performance
    WHERE mode = 'bare' AND n_servers > 0 AND throughput_ips > 0
    GROUP BY ALL
)
WINDOW same_load AS (PARTITION BY namespace, n_clients ORDER BY n_servers)
