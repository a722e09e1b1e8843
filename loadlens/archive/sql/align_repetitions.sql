WITH ticks AS (
    SELECT namespace, run_name, sequence, repetition, panel, min(ts) AS started_at,
        unnest(generate_series(0, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000, 5))
            AS elapsed_s
    FROM timeline_panels
    GROUP BY namespace, run_name, sequence, repetition, panel
),
latest AS (
    SELECT *, epoch_us(started_at) + 1000000 * elapsed_s - epoch_us(ts) AS age_us
    FROM ticks
    JOIN timeline_panels USING (namespace, run_name, sequence, repetition, panel)
    WHERE age_us >= 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY namespace, run_name, sequence, repetition, panel, elapsed_s
        ORDER BY ts DESC, line_no DESC
    )
)
SELECT namespace, run_name, sequence, panel, elapsed_s,
    count(*) AS repetitions, avg(value) AS value_mean, stddev_samp(value) AS value_std
FROM latest
WHERE value IS NOT NULL AND age_us < 30000000
GROUP BY ALL
