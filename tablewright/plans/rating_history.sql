WITH rv AS (
  SELECT *, CASE WHEN isfinite(v) THEN v END AS fv
  FROM (SELECT book_id, user_id, rating, rated_at, CASE WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*[+-]?(?i:nan)[ \t\n\x0B\f\r]*') THEN 'NaN'::DOUBLE WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*-(?i:inf|infinity)[ \t\n\x0B\f\r]*') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(rating, '[ \t\n\x0B\f\r]*[+]?(?i:inf|infinity)[ \t\n\x0B\f\r]*') THEN 'Infinity'::DOUBLE END AS v FROM ratings)),
m AS (SELECT user_id, book_id, rated_at, max(fv)::INTEGER AS stars FROM rv WHERE book_id IS NOT NULL AND fv IN (1, 2, 3, 4, 5) GROUP BY ALL),
c AS (SELECT *, lag(stars) OVER (PARTITION BY user_id, book_id ORDER BY rated_at) AS before FROM m)
SELECT user_id, book_id, stars, rated_at AS valid_from, lead(rated_at) OVER (PARTITION BY user_id, book_id ORDER BY rated_at) AS valid_to
FROM c WHERE before IS DISTINCT FROM stars
