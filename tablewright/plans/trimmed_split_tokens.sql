-- trimmed_split_tokens: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT line_id, CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS tokens FROM text_lines
