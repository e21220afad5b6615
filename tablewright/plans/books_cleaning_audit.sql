-- books_cleaning_audit: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH clean AS (
  SELECT book_id, coalesce(isbn, '0') AS isbn, authors, original_publication_year, original_title,
         CASE WHEN language_code IN ('en', 'en-CA', 'en-GB', 'en-US') THEN 'eng' WHEN language_code IS NULL OR length(language_code) <> 3 THEN 'und' ELSE language_code END AS language_code
  FROM books WHERE original_title IS NOT NULL AND original_publication_year IS NOT NULL)
SELECT 'before' AS stage, 'id' AS column_name, (SELECT count(*) FROM books WHERE (id IS NULL OR regexp_full_match(id, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'book_id' AS column_name, (SELECT count(*) FROM books WHERE (book_id IS NULL OR regexp_full_match(book_id, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'best_book_id' AS column_name, (SELECT count(*) FROM books WHERE (best_book_id IS NULL OR regexp_full_match(best_book_id, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'work_id' AS column_name, (SELECT count(*) FROM books WHERE (work_id IS NULL OR regexp_full_match(work_id, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'books_count' AS column_name, (SELECT count(*) FROM books WHERE (books_count IS NULL OR regexp_full_match(books_count, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'isbn' AS column_name, (SELECT count(*) FROM books WHERE (isbn IS NULL OR regexp_full_match(isbn, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'isbn13' AS column_name, (SELECT count(*) FROM books WHERE (isbn13 IS NULL OR regexp_full_match(isbn13, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'authors' AS column_name, (SELECT count(*) FROM books WHERE (authors IS NULL OR regexp_full_match(authors, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'original_publication_year' AS column_name, (SELECT count(*) FROM books WHERE (original_publication_year IS NULL OR regexp_full_match(original_publication_year, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'original_title' AS column_name, (SELECT count(*) FROM books WHERE (original_title IS NULL OR regexp_full_match(original_title, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'title' AS column_name, (SELECT count(*) FROM books WHERE (title IS NULL OR regexp_full_match(title, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'language_code' AS column_name, (SELECT count(*) FROM books WHERE (language_code IS NULL OR regexp_full_match(language_code, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, (SELECT list_sort(list(DISTINCT language_code)) FROM books WHERE language_code IS NOT NULL) AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'image_url' AS column_name, (SELECT count(*) FROM books WHERE (image_url IS NULL OR regexp_full_match(image_url, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'before' AS stage, 'small_image_url' AS column_name, (SELECT count(*) FROM books WHERE (small_image_url IS NULL OR regexp_full_match(small_image_url, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS n_missing, NULL::VARCHAR[] AS distinct_values
UNION ALL
SELECT 'after', 'book_id', (SELECT count(*) FROM clean WHERE (book_id IS NULL OR regexp_full_match(book_id, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))), NULL::VARCHAR[]
UNION ALL
SELECT 'after', 'isbn', (SELECT count(*) FROM clean WHERE (isbn IS NULL OR regexp_full_match(isbn, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))), NULL::VARCHAR[]
UNION ALL
SELECT 'after', 'authors', (SELECT count(*) FROM clean WHERE (authors IS NULL OR regexp_full_match(authors, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))), NULL::VARCHAR[]
UNION ALL
SELECT 'after', 'original_publication_year', (SELECT count(*) FROM clean WHERE (original_publication_year IS NULL OR regexp_full_match(original_publication_year, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))), NULL::VARCHAR[]
UNION ALL
SELECT 'after', 'original_title', (SELECT count(*) FROM clean WHERE (original_title IS NULL OR regexp_full_match(original_title, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))), NULL::VARCHAR[]
UNION ALL
SELECT 'after', 'language_code', (SELECT count(*) FROM clean WHERE (language_code IS NULL OR regexp_full_match(language_code, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))), (SELECT list_sort(list(DISTINCT language_code)) FROM clean)
