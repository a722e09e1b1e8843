WITH lists AS (
    SELECT DISTINCT poll_id, measure, job_id, ts,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.result[*]') AS entries
    FROM metric_responses
    WHERE http_status < 400
),
texts AS (
    SELECT *, entry ->> '$.value[1]' AS text
    FROM (
        SELECT *, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry FROM lists
    )
)
SELECT poll_id, measure, (place - 1)::INT AS entry_no, job_id, ts,
    entry ->> '$.metric.pod' AS pod,
    entry ->> '$.metric.gpu' AS gpu,
    try_cast(text AS DOUBLE) AS value
FROM texts
WHERE text <> '0' AND regexp_full_match(text, '[+-]Inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
