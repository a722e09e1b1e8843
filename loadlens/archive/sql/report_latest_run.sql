SELECT summary.*,
    if(sequence = 'autoscaled', 'autoscaled', 'fixed') AS family,
    try_cast(regexp_extract(sequence, '[0-9]+') AS INT) AS n_servers,
    coalesce(label, sequence) AS label, coalesce(dx, 8) AS dx, coalesce(dy, -20) AS dy,
    1.2 * max(avg_latency_ms_mean) OVER (PARTITION BY namespace) AS x_max
FROM summarise_result_folders AS summary
JOIN (
    SELECT part[1] AS namespace, max(part[2]) AS run_name
    FROM (SELECT string_split(path, '/') AS part FROM result_files)
    WHERE len(part) >= 3 AND starts_with(part[2], 'multiseq_')
    GROUP BY ALL
) USING (namespace, run_name)
LEFT JOIN sequence_labels USING (sequence)
WHERE regexp_full_match(sequence, 'autoscaled|fixed_1server|fixed_([2-9]|10)servers')
