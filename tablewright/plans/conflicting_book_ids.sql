-- conflicting_book_ids: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH v AS (SELECT book_id, best_book_id, work_id, books_count, isbn, isbn13, authors, original_publication_year, original_title, title, language_code, image_url, small_image_url, count(*) AS n FROM books GROUP BY ALL)
SELECT book_id, sum(n)::BIGINT AS n_rows, count(*) AS n_variants,
       coalesce(list_sort(list(DISTINCT original_title) FILTER (WHERE original_title IS NOT NULL)), []::VARCHAR[]) AS titles
FROM v GROUP BY book_id HAVING count(*) > 1
