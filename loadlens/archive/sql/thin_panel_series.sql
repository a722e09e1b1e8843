SELECT namespace, run_name, sequence, repetition, panel, date_trunc('minute', ts) AS minute_start,
    count(*) AS points,
    first(value ORDER BY ts, line_no) AS open_value,
    last(value ORDER BY ts, line_no) AS close_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM timeline_panels
WHERE ts IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
