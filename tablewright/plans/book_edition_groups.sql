-- book_edition_groups: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH RECURSIVE links AS (
  SELECT 'id ' || book_id AS a, 'id ' || best_book_id AS b FROM books WHERE best_book_id <> ''
  UNION SELECT 'id ' || book_id, 'work ' || work_id FROM books WHERE work_id <> ''),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(start, node) AS (
  SELECT DISTINCT 'id ' || book_id, 'id ' || book_id FROM books
  UNION SELECT r.start, l.b FROM reached r JOIN both_ways l ON r.node = l.a)
SELECT r.start[4:] AS book_id, min(o.book_id) AS edition_group, count(*) AS n_editions
FROM reached r JOIN (SELECT DISTINCT book_id FROM books) o ON r.node = 'id ' || o.book_id
GROUP BY r.start
