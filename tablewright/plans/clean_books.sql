-- clean_books: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH clean AS (
  SELECT book_id, coalesce(isbn, '0') AS isbn, authors, original_publication_year, original_title,
         CASE WHEN language_code IN ('en', 'en-CA', 'en-GB', 'en-US') THEN 'eng' WHEN language_code IS NULL OR length(language_code) <> 3 THEN 'und' ELSE language_code END AS language_code
  FROM books WHERE original_title IS NOT NULL AND original_publication_year IS NOT NULL)
SELECT * FROM clean
