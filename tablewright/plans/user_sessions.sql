WITH e AS (
    SELECT DISTINCT event_id, user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 6 HOUR, true) AS begins FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS n_events,
       count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM numbered GROUP BY user_id, visit
