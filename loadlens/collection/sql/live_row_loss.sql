SELECT job_id,
    count(*) AS open_polls,
    count(*) - count(envoy_overhead) AS no_overhead,
    count(*) - count(gpu_util) AS no_gpu,
    count(*) - count(total_latency) AS no_latency,
    count(*) FILTER (NOT kept) AS dropped,
    max(date_diff('microsecond', ts_before, ts) / 1e6) FILTER (kept) AS longest_gap_s
FROM (
    SELECT *, lag(ts) OVER (PARTITION BY job_id, kept ORDER BY ts) AS ts_before FROM measured_polls
)
GROUP BY job_id
