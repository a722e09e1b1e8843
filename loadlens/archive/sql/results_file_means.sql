SELECT namespace, run_name, sequence, repetition,
    count(*) AS client_rows,
    avg(avg_latency_us) / 1000 AS avg_latency_ms,
    avg(p50_latency_us) / 1000 AS p50_latency_ms
FROM scan_result_rows
GROUP BY ALL
