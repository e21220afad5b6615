-- orphan_ratings: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH st AS (
  SELECT book_id, bool_or(original_title IS NOT NULL AND original_publication_year IS NOT NULL) AS has_clean
  FROM books GROUP BY book_id)
SELECT r.book_id, r.user_id, r.rating, r.rated_at,
       CASE WHEN r.book_id IS NULL THEN 'null_book_id' WHEN st.has_clean IS NULL THEN 'unknown_book' ELSE 'dropped_book' END AS reason
FROM ratings r LEFT JOIN st ON r.book_id = st.book_id
WHERE r.book_id IS NULL OR st.has_clean IS NULL OR NOT st.has_clean
