SELECT namespace, metric, label_set, date_trunc('minute', ts) AS minute_start,
    count(*) AS samples,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    arg_max(value, ts) AS close_value,
    sum(if(value < value_before, value, value - value_before)) FILTER (is_counter) AS increase
FROM (
    SELECT *, lag(value, 1, value) OVER (
        PARTITION BY namespace, metric, label_set ORDER BY ts
    ) AS value_before
    FROM clean_samples
)
GROUP BY ALL
