-- lyrics_bigram_count: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH t AS (SELECT list_filter(CASE WHEN lyrics IS NULL THEN NULL WHEN lyrics = '' THEN [''] WHEN rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \t\n\x0B\f\r]') END, lambda t: t <> '') AS ws FROM lyrics)
SELECT ws[i] AS word1, ws[i + 1] AS word2, count(*) AS count
FROM (SELECT ws, unnest(range(1, len(ws))) AS i FROM t WHERE ws IS NOT NULL) GROUP BY 1, 2
