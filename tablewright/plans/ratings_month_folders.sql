-- ratings_month_folders: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT book_id, user_id, rating, rated_at, strftime(timezone('UTC', rated_at), '%Y-%m') AS month FROM ratings
