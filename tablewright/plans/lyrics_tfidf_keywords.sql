-- lyrics_tfidf_keywords: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH s AS (SELECT DISTINCT ON (song_id) * FROM lyrics),
sw AS (SELECT song_id, w, count(*) AS c FROM (SELECT song_id, unnest(list_filter(CASE WHEN lyrics IS NULL THEN NULL WHEN lyrics = '' THEN [''] WHEN rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \t\n\x0B\f\r]') END, lambda t: t <> '' AND NOT list_contains({{STOP_WORDS}}, lower(t)))) AS w FROM s) GROUP BY ALL),
n AS (SELECT count(DISTINCT song_id) AS n FROM sw),
df AS (SELECT w, count(*) AS df FROM sw GROUP BY w),
tt AS (SELECT song_id, sum(c) AS t FROM sw GROUP BY song_id),
sc AS (SELECT sw.song_id, sw.w AS word, (sw.c / tt.t) * ln(n.n / df.df) AS score
       FROM sw JOIN df ON sw.w = df.w JOIN tt ON sw.song_id = tt.song_id, n),
r AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY score DESC, word ASC) AS rank FROM sc)
SELECT song_id, rank::INTEGER AS rank, word, score FROM r WHERE rank <= 5
