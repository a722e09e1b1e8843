WITH readings AS (
    SELECT job_id,
        ts >= created_at + INTERVAL 30 SECOND AS settled,
        unnest(['envoy_overhead', 'gpu_util', 'total_latency']) AS measure,
        unnest([envoy_overhead, gpu_util, total_latency]) AS value
    FROM measured_polls
)
SELECT job_id, measure,
    count(*) AS samples,
    count(*) FILTER (settled) AS settled_samples,
    avg(value) AS mean,
    avg(value) FILTER (settled) AS settled_mean,
    mean - settled_mean AS bias
FROM readings
WHERE isfinite(value) AND value <> 0
GROUP BY job_id, measure
