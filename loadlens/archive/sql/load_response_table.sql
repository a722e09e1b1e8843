SELECT namespace, running_clients, running_servers,
    count(*) AS points,
    count(total_latency) AS latency_points,
    list_sort(list(total_latency))[(50 * latency_points + 99) // 100] AS latency_p50,
    list_sort(list(total_latency))[(95 * latency_points + 99) // 100] AS latency_p95,
    avg(gpu_util) * 100 AS gpu_util_percent
FROM scan_live_rows
WHERE running_clients > 0 AND running_servers > 0
GROUP BY namespace, running_clients, running_servers
