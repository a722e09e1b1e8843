SELECT job_id, pod_name, released_at, first_ts, coalesce(released_at, last_ts) AS left_at
FROM barrier_release
JOIN (
    SELECT job_id, pod_name, min(ts) AS first_ts, max(ts) AS last_ts
    FROM barrier_replies
    GROUP BY ALL
) USING (job_id, pod_name)
