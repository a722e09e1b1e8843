-- Every field three ways: as text, as a finite number and as a whole number.
SELECT *, [CASE WHEN n = floor(n) THEN n END FOR n IN number] AS whole
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE)
        END FOR field IN text
    ] AS number
    FROM (
        SELECT kind, namespace, run_name, sequence, repetition,
            generate_subscripts(data_lines, 1)::INT AS line_no,
            unnest(data_lines) AS text
        FROM judged_files
        WHERE status = 'ok'
    )
)
