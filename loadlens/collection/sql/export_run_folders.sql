WITH lines AS (
    SELECT run_id, sequence, repetition, 'results' AS kind, 1 AS line FROM collect_client_results
    UNION ALL
    SELECT run_id, sequence, repetition, 'live', 1 FROM collect_live_metrics
    UNION ALL
    SELECT run_id, sequence, repetition, unnest(['results', 'live']), 0 FROM client_jobs
)
SELECT run_id, sequence, repetition, kind,
    namespace || '/multiseq_' || strftime(started_at, '%Y%m%d_%H%M%S') || '_' || run_id
        || '/' || sequence
        || '/' || if(kind = 'live', 'live_metrics', 'results') || '_rep' || repetition || '.csv'
        AS path,
    sum(line)::BIGINT AS data_rows
FROM lines
JOIN load_runs USING (run_id)
GROUP BY ALL
