-- lyrics_top_words: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT w AS word, count(*) AS count FROM (SELECT unnest(CASE WHEN lyrics IS NULL THEN NULL WHEN lyrics = '' THEN [''] WHEN rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \t\n\x0B\f\r]') END) AS w FROM lyrics) WHERE NOT list_contains({{STOP_WORDS}}, lower(w)) GROUP BY w ORDER BY count DESC, w ASC LIMIT 20
