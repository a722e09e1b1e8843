SELECT job_id, wanted,
    if(wanted = 0, 'drain', 'scale') AS step,
    count(DISTINCT ts) AS readings,
    min(ts) AS started_at,
    min(ts) FILTER (if(wanted = 0, coalesce(available, 0) = 0, coalesce(available, 0) >= wanted))
        AS ready_at,
    date_diff('microsecond', started_at, ready_at) / 1e6 AS wait_s
FROM replica_polls
GROUP BY job_id, wanted
