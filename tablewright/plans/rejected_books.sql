-- rejected_books: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT *, CASE WHEN original_title IS NULL THEN 'missing_title' ELSE 'missing_year' END AS reason
FROM books WHERE original_title IS NULL OR original_publication_year IS NULL
