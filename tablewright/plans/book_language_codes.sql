-- book_language_codes: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT language_code, CASE WHEN language_code IN ('en', 'en-CA', 'en-GB', 'en-US') THEN 'eng' WHEN language_code IS NULL OR length(language_code) <> 3 THEN 'und' ELSE language_code END AS normalized, count(*) AS n_rows FROM books GROUP BY language_code
