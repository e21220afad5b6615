-- approx_top_words: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT w AS word, count(*) AS est_count FROM (SELECT unnest(string_split(value, ' ')) AS w FROM text_lines)
WHERE w <> '' GROUP BY w ORDER BY est_count DESC, word ASC LIMIT 20
