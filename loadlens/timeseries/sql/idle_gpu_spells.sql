WITH marked AS (
    SELECT *, value = 0 AND lag(value) OVER series = 0
        AND ts <= lag(ts) OVER series + INTERVAL 30 SECOND AS goes_on
    FROM clean_samples
    WHERE metric = 'nv_gpu_utilization'
    WINDOW series AS (PARTITION BY namespace, label_set ORDER BY ts)
)
SELECT namespace, label_set,
    min(ts) AS started_at,
    max(ts) AS ended_at,
    count(*) AS samples,
    date_diff('microsecond', started_at, ended_at) / 1e6 AS idle_s
FROM (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY namespace, label_set ORDER BY ts) AS spell
    FROM marked
)
GROUP BY namespace, label_set, spell
HAVING count(*) >= 2
