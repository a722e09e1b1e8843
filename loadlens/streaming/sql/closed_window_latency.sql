WITH readings AS (
    SELECT namespace, label_set, window_end, ts, s.pod,
        if(s.metric = 'envoy_http_downstream_rq_time_sum', 'downstream', 'upstream') AS side,
        s.value AS spent, c.value AS served
    FROM closed_window_samples AS s
    JOIN closed_window_samples AS c USING (namespace, label_set, window_end, ts)
    WHERE s.release = 'serving' AND c.metric = replace(s.metric, '_sum', '_count') AND (
        s.metric = 'envoy_cluster_upstream_rq_time_sum'
        OR s.metric = 'envoy_http_downstream_rq_time_sum' AND s.listener = 'ingress_grpc'
    )
)
SELECT namespace, side, label_set, window_end, pod,
    sum(if(spent < spent_before, spent, spent - spent_before)) AS time_ms,
    sum(if(served < served_before, served, served - served_before)) AS requests,
    time_ms / nullif(requests, 0) AS mean_latency_ms
FROM (
    SELECT *, lag(spent) OVER series AS spent_before, lag(served) OVER series AS served_before
    FROM readings
    WINDOW series AS (PARTITION BY namespace, side, label_set, window_end ORDER BY ts)
)
GROUP BY namespace, side, label_set, window_end, pod
HAVING count(*) >= 2
