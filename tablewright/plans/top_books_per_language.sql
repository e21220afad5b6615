-- top_books_per_language: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH clean AS (
  SELECT book_id, coalesce(isbn, '0') AS isbn, authors, original_publication_year, original_title,
         CASE WHEN language_code IN ('en', 'en-CA', 'en-GB', 'en-US') THEN 'eng' WHEN language_code IS NULL OR length(language_code) <> 3 THEN 'und' ELSE language_code END AS language_code
  FROM books WHERE original_title IS NOT NULL AND original_publication_year IS NOT NULL),
rv AS (
  SELECT *, CASE WHEN isfinite(v) THEN v END AS fv
  FROM (SELECT book_id, user_id, rating, rated_at, CASE WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*[+-]?(?i:nan)[ \t\n\x0B\f\r]*') THEN 'NaN'::DOUBLE WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*-(?i:inf|infinity)[ \t\n\x0B\f\r]*') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*[+]?(?i:inf|infinity)[ \t\n\x0B\f\r]*') THEN 'Infinity'::DOUBLE END AS v FROM ratings)),
bstats AS (
  SELECT book_id, count(*) AS n_ratings, count(fv) AS n_valid, sum(fv) AS sum_value
  FROM rv WHERE book_id IS NOT NULL GROUP BY book_id),
cat AS (SELECT DISTINCT * FROM clean),
g AS (
  SELECT c.language_code, CASE WHEN regexp_full_match(c.book_id, '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(c.book_id, '^[ \t\n\x0B\f\r]*([+-]?)', 1) || coalesce(nullif(regexp_extract(c.book_id, '^[ \t\n\x0B\f\r]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS id, c.original_title AS title, c.authors, c.isbn,
         s.sum_value / s.n_valid AS rating, s.n_valid AS n_ratings
  FROM cat c JOIN bstats s ON c.book_id = s.book_id WHERE s.n_valid >= 10),
r AS (
  SELECT *, row_number() OVER (PARTITION BY language_code ORDER BY rating DESC, n_ratings DESC, id ASC NULLS LAST,
         title ASC, authors ASC NULLS FIRST, isbn ASC NULLS FIRST) AS rank FROM g)
SELECT language_code, rank::INTEGER AS rank, id, title, rating, n_ratings FROM r WHERE rank <= 5
