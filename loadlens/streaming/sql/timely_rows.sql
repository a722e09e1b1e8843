SELECT *
FROM labelled_rows
WHERE received_at BETWEEN ts AND ts + INTERVAL 30 SECOND
