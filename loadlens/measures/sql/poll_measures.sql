SELECT job_id, poll_id,
    nullif(sum(value) FILTER (measure = 'envoy_overhead'), 'NaN') AS envoy_overhead,
    nullif(avg(value) FILTER (measure = 'gpu_util'), 'NaN') AS gpu_util,
    nullif(sum(value) FILTER (measure = 'total_latency'), 'NaN') AS total_latency
FROM (SELECT DISTINCT job_id, poll_id FROM metric_responses)
LEFT JOIN decode_instant_vector USING (job_id, poll_id)
GROUP BY job_id, poll_id
