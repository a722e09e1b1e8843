SELECT job_id, pod_name, name, CASE WHEN isfinite(number) THEN number END AS value
FROM (
    SELECT job_id, pod_name,
        unnest(['request_count', 'execution_count', 'spread_us', 'peers']) AS name,
        try_cast(unnest([
            regexp_extract(log_text, 'Request count:[\s\v]+([\d.]+)', 1),
            regexp_extract(log_text, 'Execution count:[\s\v]+([\d.]+)', 1),
            regexp_extract(log_text, 'spread[\s\v]+([\d.]+)[\s\v]+usec', 1),
            regexp_extract(log_text, 'for[\s\v]+([\d.]+)[\s\v]+peers', 1)
        ]) AS DOUBLE) AS number
    FROM (SELECT DISTINCT * FROM pod_logs)
)
