WITH sound AS (
    SELECT job_id, [
        0, p50_latency_us, p90_latency_us, p95_latency_us, p99_latency_us,
        p99_latency_us + (p99_latency_us - p95_latency_us) / 4
    ] AS knots, [0, 50, 90, 95, 99, 100] AS percents
    FROM extract_client_report
    WHERE 0 < p50_latency_us AND p50_latency_us <= p90_latency_us
        AND p90_latency_us <= p95_latency_us AND p95_latency_us <= p99_latency_us
),
pieces AS (
    SELECT job_id, piece, knots[piece] AS low, knots[piece + 1] AS high,
        percents[piece + 1] - percents[piece] AS rise
    FROM sound, range(1, 6) AS numbers (piece)
),
curves AS (
    SELECT job_id, x, count(*) // 5 AS pods,
        sum(rise * CASE WHEN high <= x THEN 1 WHEN low < x THEN (x - low) / (high - low) END)
            AS at_x,
        sum(rise * CASE WHEN high < x THEN 1 WHEN low < x THEN (x - low) / (high - low) END)
            AS just_below,
        sum(rise) FILTER (high <= x AND piece < 5) AS at_least,
        sum(rise) FILTER (low <= x) AS at_most,
        lag(x) OVER by_latency AS x_before,
        coalesce(lag(at_x) OVER by_latency, 0) AS at_x_before,
        (just_below - at_x_before) / (x - x_before) AS slope
    FROM (SELECT DISTINCT job_id, unnest(knots) AS x FROM sound)
    JOIN pieces USING (job_id)
    GROUP BY job_id, x
    WINDOW by_latency AS (PARTITION BY job_id ORDER BY x)
)
SELECT job_id, level, pods,
    arg_min(least(x, x_before + (level * pods - at_x_before) / slope), x)
        FILTER (at_x >= level * pods) / 1000 AS latency_ms,
    min(x) FILTER (at_most > level * pods) / 1000 AS lower_ms,
    min(x) FILTER (at_least >= level * pods) / 1000 AS upper_ms
FROM curves, (VALUES (50), (90), (95), (99)) AS levels (level)
GROUP BY job_id, level, pods
