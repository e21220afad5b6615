-- space_split_tokens: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT line_id, string_split(value, ' ') AS tokens FROM text_lines
