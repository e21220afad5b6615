-- file_line_stats: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT file_name, min(landed_at) AS landed_at, count(*) AS n_lines, count(*) FILTER (WHERE value = '') AS n_blank,
       sum(len(string_split(value, ' ')))::BIGINT AS n_words, sum(length(value))::BIGINT AS n_chars, max(length(value))::INTEGER AS max_line_chars
FROM text_lines GROUP BY file_name
