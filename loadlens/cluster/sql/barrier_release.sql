WITH pods AS (
    SELECT job_id, pod_name,
        count(*) AS replies,
        max(running)::INT AS max_running,
        min(ts) FILTER (running >= n_clients) AS released_at,
        date_diff('microsecond', min(ts), released_at) / 1e6 AS wait_s
    FROM (
        SELECT DISTINCT *, len(regexp_extract_all(
            coalesce(body, ''), '"phase"[ \t\v\f\r]*:[ \t\v\f\r]*"Running"'
        )) AS running
        FROM barrier_replies
    )
    JOIN client_jobs USING (job_id)
    GROUP BY job_id, pod_name
)
SELECT *,
    date_diff('microsecond', min(released_at) OVER (PARTITION BY job_id), released_at) / 1e6
        AS lag_s
FROM pods
