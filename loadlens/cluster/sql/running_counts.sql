SELECT poll_id, job_id, ts,
    count(*)::INT AS pods,
    CASE WHEN job_name IS NOT NULL
        THEN count(*) FILTER (phase = 'Running' AND labels['job-name'] = job_name)
    END::INT AS running_clients,
    (count(*) FILTER (phase = 'Running' AND labels['app.kubernetes.io/component'] = 'triton'))::INT
        AS running_servers
FROM listed_pods
GROUP BY poll_id, job_id, ts, job_name
