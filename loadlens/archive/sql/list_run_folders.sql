SELECT *,
    run_name IS NOT DISTINCT FROM (
        max(run_name) FILTER (starts_with(run_name, 'multiseq_')) OVER (PARTITION BY namespace)
    ) AS is_latest
FROM (
    SELECT part[1] AS namespace, part[2] AS run_name,
        try_strptime(regexp_extract(part[2], '^multiseq_(\d{8}_\d{6})(_\d+)?$', 1), '%Y%m%d_%H%M%S')
            AS started_at,
        count(DISTINCT sequence) AS sequences,
        count(*) AS files,
        count(*) FILTER (status = 'ok') AS usable_files,
        count(*) FILTER (kind = 'other') AS stray_files
    FROM (SELECT string_split(path, '/') AS part, sequence, kind, status FROM audit_result_files)
    WHERE len(part) >= 3
    GROUP BY ALL
)
