-- lyrics_token_rows: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH t AS (SELECT song_id, list_filter(CASE WHEN lyrics IS NULL THEN NULL WHEN lyrics = '' THEN [''] WHEN rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \t\n\x0B\f\r]') END, lambda t: NOT list_contains({{STOP_WORDS}}, lower(t))) AS wc FROM lyrics)
SELECT song_id, (i - 1)::INTEGER AS pos, wc[i] AS word FROM (SELECT song_id, wc, unnest(range(1, len(wc) + 1)) AS i FROM t WHERE wc IS NOT NULL)
