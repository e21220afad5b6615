-- lyrics_tokens: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT song_id, chart_rank, wt AS words_token, list_filter(wt, lambda t: NOT list_contains({{STOP_WORDS}}, lower(t))) AS words_clean FROM (SELECT song_id, chart_rank, CASE WHEN lyrics IS NULL THEN NULL WHEN lyrics = '' THEN [''] WHEN rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \t\n\x0B\f\r]') END AS wt FROM lyrics)
