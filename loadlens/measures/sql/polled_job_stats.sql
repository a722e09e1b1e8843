SELECT job_id,
    count(overhead) AS envoy_overhead_n,
    count(gpu) AS gpu_util_n,
    nullif(avg(overhead), 'NaN') AS envoy_overhead_avg,
    CASE WHEN bool_and(isfinite(overhead)) THEN stddev_pop(overhead) FILTER (isfinite(overhead)) END
        AS envoy_overhead_std,
    nullif(avg(gpu), 'NaN') AS gpu_util_avg,
    CASE WHEN bool_and(isfinite(gpu)) THEN stddev_pop(gpu) FILTER (isfinite(gpu)) END
        AS gpu_util_std
FROM (
    SELECT job_id, nullif(envoy_overhead, 0) AS overhead, nullif(gpu_util, 0) AS gpu
    FROM poll_measures
)
GROUP BY job_id
