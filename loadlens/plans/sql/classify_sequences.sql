SELECT sequence, runs,
    CASE
        WHEN starts_with(sequence, 'fixed_') THEN 'fixed'
        WHEN sequence = 'autoscaled' THEN 'autoscaled'
        ELSE 'other'
    END AS family,
    CASE WHEN starts_with(sequence, 'fixed_')
        THEN coalesce(try_cast(regexp_extract(sequence, 'fixed_([0-9]+)', 1) AS INT), 0)
    END AS n_servers,
    coalesce(label, sequence) AS label, coalesce(dx, 8) AS dx, coalesce(dy, -20) AS dy
FROM (SELECT sequence, count(DISTINCT run_id) AS runs FROM run_plans GROUP BY ALL)
LEFT JOIN sequence_labels USING (sequence)
