-- ratings_missing_profile: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT count(*) FILTER (WHERE (book_id IS NULL OR regexp_full_match(book_id, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS book_id,
  count(*) FILTER (WHERE (user_id IS NULL OR regexp_full_match(user_id, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS user_id,
  count(*) FILTER (WHERE (rating IS NULL OR regexp_full_match(rating, '[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*'))) AS rating,
  count(*) FILTER (WHERE rated_at IS NULL) AS rated_at
FROM ratings
