WITH e AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events)
SELECT p.event_id AS purchase_id, p.user_id, p.ts AS purchase_ts, c.event_id AS click_id, c.ts AS click_ts
FROM (SELECT * FROM e WHERE event_type = 'purchase') p
ASOF LEFT JOIN (
    SELECT user_id, ts, max(event_id) AS event_id FROM e WHERE event_type = 'click' GROUP BY user_id, ts
) c ON p.user_id = c.user_id AND p.ts > c.ts
