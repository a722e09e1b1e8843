WITH gaps AS (
    SELECT *,
        date_diff('microsecond', first_ts, last_ts) AS span,
        date_diff('microsecond', window_end - INTERVAL 30 SECOND, first_ts) AS head_gap,
        date_diff('microsecond', last_ts, window_end) AS tail_gap,
        if(10 * head_gap * (samples - 1) >= 11 * span, span / (samples - 1) / 2, head_gap) AS reach,
        if(10 * tail_gap * (samples - 1) >= 11 * span, span / (samples - 1) / 2, tail_gap) AS tail,
        if(increase > 0 AND first_value >= 0, least(reach, span * first_value / increase), reach)
            AS head
    FROM counter_windows
    WHERE metric = 'envoy_http_downstream_rq_time_count'
        AND release = 'serving' AND listener = 'ingress_grpc'
)
SELECT namespace, label_set, window_end,
    increase * (span + head + tail) / span AS requests,
    requests / 30 AS requests_per_s
FROM gaps
