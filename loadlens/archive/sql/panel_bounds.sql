SELECT namespace, run_name, sequence, panel,
    count(line_no) AS points,
    max(value) AS peak,
    CASE
        WHEN panel = 'gpu_percent' THEN 100
        WHEN points = 0 THEN NULL
        WHEN peak > 0 THEN 1.2 * peak
        ELSE 1
    END AS y_max,
    min(ts) - INTERVAL 7 MINUTE AS x_min
FROM (
    SELECT namespace, run_name, sequence,
        unnest(['clients', 'servers', 'latency_ms', 'gpu_percent']) AS panel
    FROM audit_result_files
    GROUP BY namespace, run_name, sequence
    HAVING count(DISTINCT kind) = 2
)
LEFT JOIN timeline_panels USING (namespace, run_name, sequence, panel)
GROUP BY namespace, run_name, sequence, panel
