WITH pairs AS (
    SELECT job_id,
        unnest(['envoy_overhead', 'gpu_util', 'total_latency']) AS measure,
        unnest([a.envoy_overhead, a.gpu_util, a.total_latency]) AS live,
        unnest([b.envoy_overhead, b.gpu_util, b.total_latency]) AS recomputed
    FROM measured_polls AS a
    JOIN recomputed_polls AS b USING (job_id, poll_id)
)
SELECT job_id, measure,
    count(*) FILTER (has_live AND has_recomputed) AS matched,
    count(*) FILTER (has_live AND NOT has_recomputed) AS only_live,
    count(*) FILTER (NOT has_live AND has_recomputed) AS only_recomputed,
    count(*) FILTER (NOT has_live AND NOT has_recomputed) AS neither,
    avg(live) FILTER (has_live AND has_recomputed) AS live_mean,
    avg(recomputed) FILTER (has_live AND has_recomputed) AS recomputed_mean,
    max(abs(live - recomputed)) FILTER (has_live AND has_recomputed) AS max_abs_gap
FROM (
    SELECT *, isfinite(live) IS TRUE AS has_live, isfinite(recomputed) IS TRUE AS has_recomputed
    FROM pairs
)
GROUP BY ALL
