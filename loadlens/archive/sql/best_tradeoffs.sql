WITH points AS (
    SELECT namespace, run_name, sequence,
        avg_latency_ms_mean AS latency_ms, gpu_util_percent_mean AS gpu_util_percent,
        round(avg_latency_ms_mean, 6) AS x, round(gpu_util_percent_mean, 6) AS y
    FROM summarise_result_folders
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT p.* EXCLUDE (x, y),
    count(*) FILTER (rival.run_name = p.run_name) = 0 AS best_in_run,
    count(rival.run_name) = 0 AS best_in_namespace
FROM points AS p
LEFT JOIN points AS rival ON rival.namespace = p.namespace
    AND rival.x <= p.x AND rival.y >= p.y AND (rival.x < p.x OR rival.y > p.y)
GROUP BY ALL
