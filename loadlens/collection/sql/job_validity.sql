WITH evidence AS (
    SELECT *,
        (SELECT count(*) FROM job_reports AS r WHERE r.job_id = job.job_id) AS reports,
        (SELECT count(*) FROM overlapping_jobs AS o WHERE job.job_id IN (o.job_id, o.other_job_id))
            AS rival_jobs,
        (SELECT date_diff('microsecond', min(released_at), max(left_at)) / 1e6
            FROM barrier_stays AS b WHERE b.job_id = job.job_id) AS start_spread_s,
        (SELECT count(*) FROM barrier_stays AS b
            WHERE b.job_id = job.job_id AND released_at IS NULL) AS unreleased_pods
    FROM client_jobs AS job
), fleets AS (
    SELECT job_id, min(running_servers) AS fewest_servers, max(running_servers) AS most_servers
    FROM running_counts
    GROUP BY job_id
)
SELECT job_id, run_id, reports, fewest_servers, most_servers, rival_jobs, start_spread_s,
    unreleased_pods,
    CASE
        WHEN status <> 'succeeded' THEN 'not_succeeded'
        WHEN reports < n_clients THEN 'missing_reports'
        WHEN mode = 'bare' AND (fewest_servers <> n_servers OR most_servers <> n_servers)
            THEN 'wrong_fleet'
        WHEN rival_jobs > 0 THEN 'shared_test_bed'
        WHEN start_spread_s > 5 THEN 'ragged_start'
        ELSE 'ok'
    END AS verdict
FROM evidence
JOIN job_completion USING (job_id)
LEFT JOIN fleets USING (job_id)
