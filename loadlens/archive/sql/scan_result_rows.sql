SELECT namespace, run_name, sequence, repetition, line_no,
    try_cast(whole[1] AS INT) AS n_clients,
    nullif(text[2], '') AS pod_name,
    try_cast(whole[3] AS BIGINT) AS batch_size,
    number[4] AS throughput_ips,
    try_cast(whole[5] AS BIGINT) AS avg_latency_us,
    try_cast(whole[6] AS BIGINT) AS p50_latency_us,
    try_cast(whole[7] AS BIGINT) AS p90_latency_us,
    try_cast(whole[8] AS BIGINT) AS p95_latency_us,
    try_cast(whole[9] AS BIGINT) AS p99_latency_us,
    try_cast(whole[10] AS BIGINT) AS avg_request_latency_us,
    try_cast(whole[11] AS BIGINT) AS overhead_us,
    try_cast(whole[12] AS BIGINT) AS queue_us,
    try_cast(whole[13] AS BIGINT) AS compute_input_us,
    try_cast(whole[14] AS BIGINT) AS compute_infer_us,
    try_cast(whole[15] AS BIGINT) AS compute_output_us,
    number[16] AS envoy_overhead_avg,
    number[17] AS envoy_overhead_std,
    number[18] AS gpu_util_avg,
    number[19] AS gpu_util_std,
    nullif(text[20], '') AS mode,
    try_cast(whole[21] AS INT) AS n_servers,
    try_cast(whole[22] AS INT) AS row_repetition
FROM file_lines
WHERE kind = 'results'
