WITH latest AS (
    SELECT path, content,
        regexp_extract(
            path, '^([^/]+)/([^/]+)/([^/]+)/(results|live_metrics)_rep(0|[1-9][0-9]{0,8})\.csv$',
            ['namespace', 'run_name', 'sequence', 'stem', 'number']
        ) AS part,
        [
            string_split(line, ',') FOR line IN regexp_split_to_array(content, '\r?\n')
            IF line <> ''
        ] AS lines
    FROM (SELECT DISTINCT ON (path) * FROM result_files ORDER BY path, copied_at DESC)
)
SELECT path,
    CASE part.stem WHEN 'results' THEN 'results' WHEN 'live_metrics' THEN 'live' ELSE 'other' END
        AS kind,
    nullif(part.namespace, '') AS namespace,
    nullif(part.run_name, '') AS run_name,
    nullif(part.sequence, '') AS sequence,
    nullif(part.number, '')::INT AS repetition,
    CASE
        WHEN kind = 'other' THEN 'ignored'
        WHEN content IS NULL THEN 'unreadable'
        WHEN len(lines) = 0 THEN 'empty'
        WHEN len(lines) = 1 THEN 'header_only'
        WHEN list_max([len(fields) FOR fields IN lines[2:]]) > if(kind = 'live', 6, 22)
            THEN 'malformed'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', len(lines) - 1, 0) AS data_rows,
    lines[2:] AS data_lines
FROM latest
