SELECT namespace, run_name, sequence, repetition, line_no,
    CASE WHEN regexp_full_match(text[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(text[1] AS TIMESTAMP)
    END AS ts,
    try_cast(whole[2] AS INT) AS running_clients,
    try_cast(whole[3] AS INT) AS running_servers,
    number[4] AS envoy_overhead,
    number[5] AS gpu_util,
    number[6] AS total_latency
FROM file_lines
WHERE kind = 'live'
