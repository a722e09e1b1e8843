SELECT run_id, sequence, phase_no, phase.mode AS mode,
    CASE
        WHEN phase.mode IS NULL OR phase.n_clients IS NULL OR phase.n_servers IS NULL
            THEN 'missing_field'
        WHEN phase.mode NOT IN ('autoscaled', 'bare') THEN 'bad_mode'
        ELSE 'ok'
    END AS verdict
FROM plan_entries
