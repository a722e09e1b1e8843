SELECT job_id, client_ms, proxy_ms, server_ms,
    coalesce(proxy_values, 0) AS proxy_values,
    client_ms - proxy_ms AS before_proxy_ms,
    proxy_ms - server_ms AS behind_proxy_ms
FROM (
    SELECT job_id,
        avg(avg_latency_us) / 1000 AS client_ms, avg(avg_request_latency_us) / 1000 AS server_ms
    FROM job_reports
    WHERE mode = 'autoscaled'
    GROUP BY ALL
)
LEFT JOIN (
    SELECT job_id, avg(value) AS proxy_ms, count(*) AS proxy_values
    FROM decode_instant_vector
    WHERE measure = 'total_latency' AND isfinite(value) AND value > 0
    GROUP BY ALL
) USING (job_id)
