WITH server_times AS (
    SELECT *, coalesce(wait_s, date_diff('microsecond', started_at, last_ts) / 1e6) AS seconds
    FROM replica_readiness
    JOIN (SELECT job_id, wanted, max(ts) AS last_ts FROM replica_polls GROUP BY ALL)
        USING (job_id, wanted)
), per_job AS (
    SELECT run_id, finished_at,
        (SELECT max(ts) FROM job_polls WHERE job_id = j.job_id) AS last_ts,
        (SELECT sum(seconds) FROM server_times WHERE job_id = j.job_id AND wanted = 0) AS drain,
        (SELECT sum(seconds) FROM server_times WHERE job_id = j.job_id AND wanted <> 0) AS grow,
        (SELECT count(*) FROM server_times WHERE job_id = j.job_id AND wait_s IS NULL) AS unready,
        (SELECT max(date_diff('microsecond', first_ts, left_at)) / 1e6
            FROM barrier_stays WHERE job_id = j.job_id) AS barrier,
        (SELECT count(*) FROM barrier_stays WHERE job_id = j.job_id AND released_at IS NULL) AS held,
        created_at
    FROM client_jobs AS j
    JOIN job_completion USING (job_id)
)
SELECT run_id,
    count(*) AS jobs,
    coalesce(sum(drain), 0) AS drain_s,
    coalesce(sum(grow), 0) AS scale_s,
    coalesce(sum(barrier), 0) AS barrier_s,
    coalesce(sum(date_diff('microsecond', created_at, coalesce(finished_at, last_ts)) / 1e6), 0)
        AS job_s,
    count(*) FILTER (finished_at IS NULL) AS unended_jobs,
    sum(unready)::BIGINT AS unended_server_waits,
    sum(held)::BIGINT AS unreleased_pods,
    (drain_s + scale_s) / nullif(drain_s + scale_s + job_s, 0) AS preparation_share
FROM per_job
GROUP BY run_id
