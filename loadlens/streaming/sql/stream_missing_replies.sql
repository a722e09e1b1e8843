SELECT poll_id, measure, job_id, run_id, ts
FROM known_polls AS poll,
    (VALUES ('envoy_overhead'), ('gpu_util'), ('total_latency')) AS asked (measure)
WHERE NOT ends_job
    AND ts + INTERVAL 30 SECOND
        < greatest((SELECT max(ts) FROM job_polls), (SELECT max(ts) FROM metric_responses))
    AND NOT EXISTS (
        FROM metric_responses AS reply
        WHERE reply.poll_id = poll.poll_id AND reply.job_id = poll.job_id
            AND reply.measure = asked.measure
            AND abs(epoch_us(reply.ts) - epoch_us(poll.ts)) <= 30000000
    )
