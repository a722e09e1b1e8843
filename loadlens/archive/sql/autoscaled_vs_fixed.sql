WITH sequences AS (
    SELECT namespace, run_name, sequence,
        avg(avg_latency_ms) AS latency,
        stddev_samp(avg_latency_ms) ** 2 / count(avg_latency_ms) AS noise,
        avg(gpu_util_percent) AS gpu
    FROM repetition_summary
    GROUP BY ALL
)
SELECT namespace, run_name, fixed.sequence,
    scaled.latency - fixed.latency AS latency_gap_ms,
    CASE WHEN abs(fixed.latency) > 1e-9 THEN scaled.latency / fixed.latency END AS latency_ratio,
    scaled.gpu - fixed.gpu AS gpu_gap_points,
    CASE WHEN sqrt(scaled.noise + fixed.noise) > 1e-9
        THEN latency_gap_ms / sqrt(scaled.noise + fixed.noise)
    END AS latency_t
FROM sequences AS fixed
JOIN sequences AS scaled USING (namespace, run_name)
WHERE starts_with(fixed.sequence, 'fixed_') AND scaled.sequence = 'autoscaled'
