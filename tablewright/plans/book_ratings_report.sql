-- book_ratings_report: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH clean AS (
  SELECT book_id, coalesce(isbn, '0') AS isbn, authors, original_publication_year, original_title,
         CASE WHEN language_code IN ('en', 'en-CA', 'en-GB', 'en-US') THEN 'eng' WHEN language_code IS NULL OR length(language_code) <> 3 THEN 'und' ELSE language_code END AS language_code
  FROM books WHERE original_title IS NOT NULL AND original_publication_year IS NOT NULL),
rv AS (
  SELECT *, CASE WHEN isfinite(v) THEN v END AS fv
  FROM (SELECT book_id, user_id, rating, rated_at, CASE WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*[+-]?(?i:nan)[ \t\n\x0B\f\r]*') THEN 'NaN'::DOUBLE WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*-(?i:inf|infinity)[ \t\n\x0B\f\r]*') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*[+]?(?i:inf|infinity)[ \t\n\x0B\f\r]*') THEN 'Infinity'::DOUBLE END AS v FROM ratings)),
cat AS (SELECT DISTINCT * FROM clean),
stats AS (SELECT book_id, count(v) AS n_read, sum(v) AS sum_read FROM rv WHERE book_id IS NOT NULL GROUP BY book_id),
rep AS (
  SELECT CASE WHEN regexp_full_match(c.book_id, '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(c.book_id, '^[ \t\n\x0B\f\r]*([+-]?)', 1) || coalesce(nullif(regexp_extract(c.book_id, '^[ \t\n\x0B\f\r]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS id, c.original_title AS title, c.authors,
         CASE WHEN regexp_full_match(c.original_publication_year, '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(c.original_publication_year, '^[ \t\n\x0B\f\r]*([+-]?)', 1) || coalesce(nullif(regexp_extract(c.original_publication_year, '^[ \t\n\x0B\f\r]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS year,
         CASE WHEN s.n_read = 0 THEN NULL
              WHEN isfinite(s.sum_read / s.n_read) THEN round((s.sum_read / s.n_read)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
              ELSE s.sum_read / s.n_read END AS rating,
         c.language_code, c.isbn
  FROM cat c JOIN stats s ON c.book_id = s.book_id)
SELECT * FROM rep ORDER BY rating DESC NULLS LAST
