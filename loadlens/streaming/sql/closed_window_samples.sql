SELECT namespace, metric, label_set, release, listener, pod, gpu, ts, window_end,
    max(value) AS value
FROM (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(5 * unnest(range(1, 7))) AS window_end
    FROM timely_rows
    WHERE isfinite(value)
)
WHERE window_end <= (SELECT max(ts) - INTERVAL 30 SECOND FROM timely_rows)
GROUP BY ALL
