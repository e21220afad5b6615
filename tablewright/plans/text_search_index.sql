-- text_search_index: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH w AS (
  SELECT file_name, line_no, unnest(string_split_regex(lower(value), '[ \t\n\x0B\f\r]+')) AS word FROM text_lines)
SELECT word, file_name, list_sort(list(DISTINCT line_no)) AS line_nos, count(*) AS n_occurrences
FROM w WHERE word <> '' GROUP BY word, file_name
