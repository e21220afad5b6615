-- lyrics_decade_naive_bayes: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH s AS (SELECT DISTINCT ON (song_id) song_id, (floor(chart_year / 10) * 10)::INTEGER AS decade, lyrics FROM lyrics),
sw AS (SELECT song_id, decade, w, count(*) AS n FROM (SELECT song_id, decade, unnest(list_filter(CASE WHEN lyrics IS NULL THEN NULL WHEN lyrics = '' THEN [''] WHEN rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \t\n\x0B\f\r]') END, lambda t: t <> '' AND NOT list_contains({{STOP_WORDS}}, lower(t)))) AS w FROM s) GROUP BY ALL),
ps AS (SELECT song_id, decade, sum(n) AS t FROM sw GROUP BY ALL),
cls AS (SELECT decade AS c, count(*) AS songs, sum(t) AS tokens FROM ps GROUP BY decade),
v AS (SELECT count(DISTINCT w) AS nv FROM sw),
nt AS (SELECT count(*) AS n FROM ps),
dw AS (SELECT decade AS c, w, sum(n) AS cnt FROM sw GROUP BY ALL),
ov AS (SELECT sw.song_id, dw.c, sum(sw.n * ln(dw.cnt + 1)) AS o FROM sw JOIN dw ON sw.w = dw.w GROUP BY ALL),
sc AS (SELECT ps.song_id, ps.decade, cls.c,
              ln(cls.songs / nt.n) - ps.t * ln(cls.tokens + v.nv) + coalesce(ov.o, 0) AS score
       FROM ps CROSS JOIN cls CROSS JOIN v CROSS JOIN nt
       LEFT JOIN ov ON ov.song_id = ps.song_id AND ov.c = cls.c)
SELECT song_id, decade, first(c ORDER BY score DESC, c ASC)::INTEGER AS predicted FROM sc GROUP BY song_id, decade
