SELECT namespace, metric, label_set, window_end, release, listener,
    count(*) AS samples,
    sum(if(value < value_before, value, value - value_before)) AS increase,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    arg_min(value, ts) AS first_value
FROM (
    SELECT *, lag(value) OVER (
        PARTITION BY namespace, metric, label_set, window_end ORDER BY ts
    ) AS value_before
    FROM windowed_samples
    WHERE is_counter
)
GROUP BY ALL
HAVING count(*) >= 2
