SELECT run_id, sequence, sequence_no,
    (generate_subscripts(phases, 1) - 1)::INT AS phase_no,
    unnest(phases) AS phase
FROM run_plans
