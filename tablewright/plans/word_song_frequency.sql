-- word_song_frequency: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH s AS (SELECT DISTINCT ON (song_id) * FROM lyrics),
sw AS (SELECT song_id, w, count(*) AS c FROM (SELECT song_id, unnest(list_filter(CASE WHEN lyrics IS NULL THEN NULL WHEN lyrics = '' THEN [''] WHEN rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \t\n\x0B\f\r]') END, lambda t: t <> '' AND NOT list_contains({{STOP_WORDS}}, lower(t)))) AS w FROM s) GROUP BY ALL)
SELECT w AS word, count(*) AS n_songs, sum(c)::BIGINT AS n_occurrences FROM sw GROUP BY w
