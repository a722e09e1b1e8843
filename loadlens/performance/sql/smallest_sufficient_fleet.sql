SELECT namespace, n_clients,
    count(*) AS sizes_tested,
    count(*) FILTER (tail <= 25) AS sizes_sufficient,
    min(size) FILTER (tail <= 25) AS n_servers,
    arg_min(tail, size) FILTER (tail <= 25) AS worst_p99_ms
FROM (
    SELECT namespace, n_clients, n_servers AS size, max(worst_p99_ms) AS tail
    FROM job_performance
    WHERE mode = 'bare' AND worst_p99_ms IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
