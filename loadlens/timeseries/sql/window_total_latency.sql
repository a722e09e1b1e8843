SELECT namespace, window_end,
    count(*) AS pods,
    sum(latency) AS total_latency,
    sum(time_ms) / nullif(sum(requests), 0) AS weighted_latency_ms
FROM (
    SELECT namespace, window_end, pod,
        sum(mean_latency_ms) AS latency, sum(time_ms) AS time_ms, sum(requests) AS requests
    FROM window_mean_latency
    WHERE side = 'downstream'
    GROUP BY ALL
    HAVING count(*) = count(mean_latency_ms) AND latency <> 0
)
GROUP BY ALL
