SELECT job_id,
    count(DISTINCT pod_name) AS pods,
    count(DISTINCT pod_name) FILTER (phase = 'Running') AS running_pods,
    max(ts) AS last_seen,
    date_diff('microsecond', created_at, last_seen) / 1e6 AS lingered_s
FROM listed_pods AS pod
WHERE labels['job-name'] <> job_name
    AND coalesce(created_at >= (
        SELECT min(owner.created_at)
        FROM client_jobs AS owner
        JOIN client_jobs AS polled USING (namespace)
        WHERE polled.job_id = pod.job_id AND owner.job_name = pod.labels['job-name']
    ), true)
GROUP BY job_id, created_at
