-- file_word_count_trimmed: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT w AS word, count(*) AS count, '(' || w || ',' || count(*) || ')' AS line FROM (SELECT unnest(CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS w FROM text_lines) GROUP BY w
