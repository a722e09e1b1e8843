WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY namespace, run_name, sequence, kind ORDER BY path
    )::INT AS pair_no
    FROM audit_result_files
)
SELECT namespace, run_name, sequence, pair_no,
    results.repetition AS results_repetition,
    live.repetition AS live_repetition,
    results.repetition <> live.repetition AS mispaired,
    results.status = 'ok' AND live.status = 'ok' AS usable
FROM ranked AS results
JOIN ranked AS live USING (namespace, run_name, sequence, pair_no)
WHERE results.kind = 'results' AND live.kind = 'live'
