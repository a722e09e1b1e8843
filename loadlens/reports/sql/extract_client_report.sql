SELECT job_id, pod_name,
    try_cast(regexp_extract(log, 'Batch size:[\s\v]+(\d+)', 1) AS BIGINT)
        AS batch_size,
    try_cast(regexp_extract(log, 'Throughput:[\s\v]+([\d.]+)[\s\v]+infer/sec', 1) AS DOUBLE)
        AS throughput_ips,
    try_cast(regexp_extract(log, 'Avg latency:[\s\v]+(\d+)[\s\v]+usec', 1) AS BIGINT)
        AS avg_latency_us,
    try_cast(regexp_extract(log, 'p50 latency:[\s\v]+(\d+)[\s\v]+usec', 1) AS BIGINT)
        AS p50_latency_us,
    try_cast(regexp_extract(log, 'p90 latency:[\s\v]+(\d+)[\s\v]+usec', 1) AS BIGINT)
        AS p90_latency_us,
    try_cast(regexp_extract(log, 'p95 latency:[\s\v]+(\d+)[\s\v]+usec', 1) AS BIGINT)
        AS p95_latency_us,
    try_cast(regexp_extract(log, 'p99 latency:[\s\v]+(\d+)[\s\v]+usec', 1) AS BIGINT)
        AS p99_latency_us,
    try_cast(regexp_extract(log, 'Avg request latency:[\s\v]+(\d+)[\s\v]+usec', 1) AS BIGINT)
        AS avg_request_latency_us,
    try_cast(regexp_extract(log, 'overhead[\s\v]+(\d+)[\s\v]+usec', 1) AS BIGINT)
        AS overhead_us,
    try_cast(regexp_extract(log, 'queue[\s\v]+(\d+)[\s\v]+usec', 1) AS BIGINT)
        AS queue_us,
    try_cast(regexp_extract(log, 'compute input[\s\v]+(\d+)[\s\v]+usec', 1) AS BIGINT)
        AS compute_input_us,
    try_cast(regexp_extract(log, 'compute infer[\s\v]+(\d+)[\s\v]+usec', 1) AS BIGINT)
        AS compute_infer_us,
    try_cast(regexp_extract(log, 'compute output[\s\v]+(\d+)[\s\v]+usec', 1) AS BIGINT)
        AS compute_output_us
FROM (SELECT DISTINCT job_id, pod_name, log_text AS log FROM pod_logs)
