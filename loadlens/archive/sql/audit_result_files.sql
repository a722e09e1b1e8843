SELECT * EXCLUDE (data_lines)
FROM judged_files
