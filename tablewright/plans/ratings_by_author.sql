-- ratings_by_author: the job's result in plain SQL for DuckDB, over the input tables as views.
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
dim AS (SELECT DISTINCT book_id, author FROM (SELECT book_id, regexp_replace(unnest(string_split(authors, ', ')), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS author FROM clean WHERE authors IS NOT NULL) WHERE author <> '')
SELECT d.author AS author, count(*) AS n_books, sum(s.n_ratings)::BIGINT AS n_ratings, sum(s.n_valid)::BIGINT AS n_valid,
       sum(s.sum_value) / nullif(sum(s.n_valid), 0) AS mean_rating
FROM dim d JOIN bstats s ON d.book_id = s.book_id
GROUP BY d.author
