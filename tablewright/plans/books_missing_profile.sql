-- books_missing_profile: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT count(*) FILTER (WHERE (id IS NULL OR regexp_full_match(id, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS id,
  count(*) FILTER (WHERE (book_id IS NULL OR regexp_full_match(book_id, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS book_id,
  count(*) FILTER (WHERE (best_book_id IS NULL OR regexp_full_match(best_book_id, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS best_book_id,
  count(*) FILTER (WHERE (work_id IS NULL OR regexp_full_match(work_id, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS work_id,
  count(*) FILTER (WHERE (books_count IS NULL OR regexp_full_match(books_count, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS books_count,
  count(*) FILTER (WHERE (isbn IS NULL OR regexp_full_match(isbn, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS isbn,
  count(*) FILTER (WHERE (isbn13 IS NULL OR regexp_full_match(isbn13, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS isbn13,
  count(*) FILTER (WHERE (authors IS NULL OR regexp_full_match(authors, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS authors,
  count(*) FILTER (WHERE (original_publication_year IS NULL OR regexp_full_match(original_publication_year, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS original_publication_year,
  count(*) FILTER (WHERE (original_title IS NULL OR regexp_full_match(original_title, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS original_title,
  count(*) FILTER (WHERE (title IS NULL OR regexp_full_match(title, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS title,
  count(*) FILTER (WHERE (language_code IS NULL OR regexp_full_match(language_code, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS language_code,
  count(*) FILTER (WHERE (image_url IS NULL OR regexp_full_match(image_url, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS image_url,
  count(*) FILTER (WHERE (small_image_url IS NULL OR regexp_full_match(small_image_url, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS small_image_url
FROM books
