-- artist_vocabulary: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH s AS (SELECT DISTINCT ON (song_id) * FROM lyrics),
t AS (SELECT artist, song_id, list_filter(CASE WHEN lyrics IS NULL THEN NULL WHEN lyrics = '' THEN [''] WHEN rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \t\n\x0B\f\r]') END, lambda t: t <> '') AS ws FROM s),
v AS (SELECT artist, count(*) AS nd, sum(n) AS nt FROM (SELECT artist, w, count(*) AS n FROM (SELECT artist, unnest(ws) AS w FROM t) GROUP BY ALL) GROUP BY artist)
SELECT t.artist, count(DISTINCT t.song_id) AS n_songs, coalesce(any_value(v.nt), 0)::BIGINT AS n_tokens,
       coalesce(any_value(v.nd), 0)::BIGINT AS n_distinct_words,
       any_value(v.nd)::DOUBLE / nullif(any_value(v.nt), 0) AS type_token_ratio
FROM t LEFT JOIN v ON t.artist = v.artist GROUP BY t.artist
