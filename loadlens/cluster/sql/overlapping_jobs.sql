WITH lives AS (
    SELECT job_id, namespace, run_id, created_at, max(ts) AS ended_at FROM known_polls GROUP BY ALL
)
SELECT a.job_id, b.job_id AS other_job_id, a.namespace,
    greatest(a.created_at, b.created_at) AS overlap_start,
    least(a.ended_at, b.ended_at) AS overlap_end,
    date_diff('microsecond', overlap_start, overlap_end) / 1e6 AS overlap_s
FROM lives AS a
JOIN lives AS b ON a.namespace = b.namespace AND a.run_id <> b.run_id AND a.job_id < b.job_id
WHERE overlap_start < overlap_end
