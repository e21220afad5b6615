-- word_first_year: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT w AS word, min(chart_year) AS first_year, max(chart_year) AS last_year, count(DISTINCT chart_year) AS n_years
FROM (SELECT chart_year, unnest(list_filter(CASE WHEN lyrics IS NULL THEN NULL WHEN lyrics = '' THEN [''] WHEN rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rtrim(lower(lyrics), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \t\n\x0B\f\r]') END, lambda t: t <> '' AND NOT list_contains({{STOP_WORDS}}, lower(t)))) AS w FROM lyrics) GROUP BY w
