WITH times AS (
    SELECT namespace, metric, label_set, is_counter, ts,
        count(*) AS delivered,
        count(*) FILTER (isfinite(value)) AS usable,
        count(DISTINCT value) FILTER (isfinite(value)) AS versions
    FROM labelled_rows
    GROUP BY ALL
),
steps AS (
    SELECT namespace, metric, label_set, ts,
        date_diff('microsecond', lag(ts) OVER series, ts) / 1e6 AS gap_s,
        value < lag(value) OVER series AS dropped
    FROM clean_samples
    WINDOW series AS (PARTITION BY namespace, metric, label_set ORDER BY ts)
)
SELECT namespace, metric, label_set,
    sum(delivered)::BIGINT AS raw_rows,
    sum(delivered - usable)::BIGINT AS bad_rows,
    count(*) FILTER (usable > 0) AS samples,
    count(*) FILTER (versions > 1) AS conflicts,
    min(ts) FILTER (usable > 0) AS first_ts,
    max(ts) FILTER (usable > 0) AS last_ts,
    max(gap_s) AS max_gap_s,
    count(*) FILTER (gap_s >= 30) AS long_gaps,
    CASE WHEN is_counter THEN count(*) FILTER (dropped) END AS resets
FROM times
LEFT JOIN steps USING (namespace, metric, label_set, ts)
GROUP BY namespace, metric, label_set, is_counter
