-- duplicate_rating_rows: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT book_id, user_id, rating, rated_at, count(*) AS copies FROM ratings GROUP BY ALL HAVING count(*) > 1
