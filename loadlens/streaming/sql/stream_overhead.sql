SELECT namespace, window_end, count(*) AS pods, sum(overhead) AS envoy_overhead
FROM (
    SELECT namespace, window_end, pod,
        sum(mean_latency_ms) FILTER (side = 'downstream')
            - sum(mean_latency_ms) FILTER (side = 'upstream') AS overhead
    FROM closed_window_latency
    GROUP BY ALL
    HAVING count(*) = count(mean_latency_ms) AND abs(overhead) > 1e-9
)
GROUP BY ALL
