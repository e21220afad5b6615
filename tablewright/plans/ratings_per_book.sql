-- ratings_per_book: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT book_id, count(*) AS count FROM ratings GROUP BY book_id
