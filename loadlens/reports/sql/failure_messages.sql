SELECT split_part(line, ':', 1) AS level,
    regexp_replace(regexp_replace(line, '^[A-Z]+: ', ''), '[0-9]+', '#', 'g') AS wording,
    count(*) AS lines,
    count(DISTINCT (job_id, pod_name)) AS pods,
    count(DISTINCT job_id) AS jobs,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM (
    SELECT *, unnest(regexp_split_to_array(log_text, '\r?\n')) AS line
    FROM (SELECT DISTINCT * FROM pod_logs)
)
WHERE starts_with(line, 'ERROR: ') OR starts_with(line, 'WARN: ')
GROUP BY ALL
