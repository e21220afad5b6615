-- lyrics_top_words_by_year: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH c AS (
  SELECT chart_year, w AS word, count(*) AS count FROM (SELECT chart_year, unnest(list_filter(CASE WHEN lyrics IS NULL THEN NULL WHEN lyrics = '' THEN [''] WHEN rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \t\n\x0B\f\r]') END, lambda t: t <> '' AND NOT list_contains({{STOP_WORDS}}, lower(t)))) AS w FROM lyrics) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY chart_year ORDER BY count DESC, word ASC) AS rank FROM c)
SELECT chart_year, rank::INTEGER AS rank, word, count FROM r WHERE rank <= 10
