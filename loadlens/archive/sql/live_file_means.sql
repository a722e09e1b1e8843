SELECT namespace, run_name, sequence, repetition,
    count(*) AS live_rows,
    avg(gpu_util) * 100 AS gpu_util_percent
FROM scan_live_rows
GROUP BY ALL
