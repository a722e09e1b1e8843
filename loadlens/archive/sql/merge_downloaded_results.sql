SELECT path, copied_at,
    min(copied_at) OVER (PARTITION BY path) AS first_copied_at,
    strlen(content) AS size_bytes,
    sha256(content) AS sha256
FROM result_files
QUALIFY row_number() OVER (PARTITION BY path ORDER BY copied_at DESC) = 1
