SELECT run_id, sequence,
    count(DISTINCT repetition)::INT AS planned,
    any_value(incomplete)::INT AS incomplete,
    any_value(lowest) AS next_start,
    (count(DISTINCT repetition) FILTER (repetition >= lowest))::INT AS next_repetitions,
    bool_or(verdict <> 'ok') AS needs_fix
FROM expand_plan
JOIN validate_plans USING (run_id, sequence, phase_no)
JOIN (
    SELECT run_id, sequence, count(DISTINCT repetition) AS incomplete, min(repetition) AS lowest
    FROM missing_phases
    GROUP BY ALL
) USING (run_id, sequence)
GROUP BY run_id, sequence
