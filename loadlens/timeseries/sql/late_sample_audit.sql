SELECT namespace, received_at::DATE AS day,
    count(*) AS raw_rows,
    avg(delay_s) AS mean_delay_s,
    max(delay_s) AS max_delay_s,
    count(*) FILTER (delay_s > 30) AS late_rows,
    count(*) FILTER (ts < front) AS out_of_order,
    count(*) FILTER (ts < front - INTERVAL 30 SECOND) AS far_behind
FROM (
    SELECT *, date_diff('microsecond', ts, received_at) / 1e6 AS delay_s,
        max(ts) OVER (
            PARTITION BY namespace ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS front
    FROM metric_samples
)
GROUP BY ALL
