SELECT ts::DATE AS day, measure,
    count(*) AS replies,
    count(kept) AS usable,
    count(*) FILTER (http_status < 400 AND json_valid(body) AND kept IS NULL) AS no_value,
    count(*) FILTER (http_status IS NULL) AS no_reply,
    count(*) FILTER (http_status >= 400) AS http_error,
    count(*) FILTER (http_status < 400 AND body IS NULL) AS no_body,
    count(*) FILTER (http_status < 400 AND NOT json_valid(body)) AS malformed_json
FROM (SELECT DISTINCT * FROM metric_responses)
LEFT JOIN (
    SELECT DISTINCT poll_id, measure, true AS kept FROM decode_instant_vector
) USING (poll_id, measure)
GROUP BY ALL
