SELECT namespace, sequence, repetition, attempts, run_name,
    coalesce(client_rows, 0) AS client_rows, coalesce(live_rows, 0) AS live_rows,
    avg_latency_ms, gpu_util_percent
FROM (
    SELECT namespace, sequence, repetition, count(DISTINCT run_name) AS attempts
    FROM audit_result_files
    WHERE starts_with(run_name, 'multiseq_')
    GROUP BY ALL
)
LEFT JOIN (
    SELECT DISTINCT ON (namespace, sequence, repetition) *
    FROM repetition_summary
    WHERE starts_with(run_name, 'multiseq_')
    ORDER BY run_name DESC
) USING (namespace, sequence, repetition)
