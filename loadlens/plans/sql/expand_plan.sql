SELECT run_id, sequence, repetition::INT AS repetition, phase_no,
    row_number() OVER (
        PARTITION BY run_id ORDER BY sequence_no, sequence, repetition, phase_no
    ) - 1 AS step_no,
    phase.mode AS mode, phase.n_clients AS n_clients, phase.n_servers AS n_servers,
    coalesce(phase.request_count, 5000) AS request_count,
    coalesce(phase.restart_servers, true) AS restart_servers,
    CASE phase.mode WHEN 'autoscaled' THEN 1 WHEN 'bare' THEN phase.n_servers END AS min_replicas,
    CASE phase.mode WHEN 'autoscaled' THEN 10 WHEN 'bare' THEN phase.n_servers END AS max_replicas
FROM plan_entries
JOIN (
    SELECT run_id, coalesce(start_rep, 0) + unnest(range(coalesce(repetitions, 1))) AS repetition
    FROM load_runs
) USING (run_id)
