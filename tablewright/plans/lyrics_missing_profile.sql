-- lyrics_missing_profile: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT count(*) FILTER (WHERE song_id IS NULL) AS song_id,
  count(*) FILTER (WHERE chart_rank IS NULL) AS chart_rank,
  count(*) FILTER (WHERE (song IS NULL OR regexp_full_match(song, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS song,
  count(*) FILTER (WHERE (artist IS NULL OR regexp_full_match(artist, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS artist,
  count(*) FILTER (WHERE chart_year IS NULL) AS chart_year,
  count(*) FILTER (WHERE (lyrics IS NULL OR regexp_full_match(lyrics, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS lyrics,
  count(*) FILTER (WHERE source IS NULL) AS source
FROM lyrics
