-- repeated_songs: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT song, artist, count(DISTINCT chart_year) AS n_years, min(chart_year) AS first_year, max(chart_year) AS last_year,
       min(chart_rank) AS best_rank, count(DISTINCT lyrics) <= 1 AS same_lyrics
FROM lyrics GROUP BY song, artist HAVING count(DISTINCT chart_year) > 1
