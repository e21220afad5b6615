-- lyrics_word_count: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT w AS word, count(*) AS count FROM (SELECT unnest(string_split(lyrics, ' ')) AS w FROM lyrics WHERE lyrics IS NOT NULL) GROUP BY w ORDER BY count DESC
