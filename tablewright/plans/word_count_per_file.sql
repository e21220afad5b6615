-- word_count_per_file: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT file_name, w AS word, count(*) AS count FROM (SELECT file_name, unnest(string_split(value, ' ')) AS w FROM text_lines) GROUP BY ALL
