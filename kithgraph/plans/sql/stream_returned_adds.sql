WITH adds AS (SELECT * FROM edits WHERE kind = 'add' AND u <> v)
SELECT e.event_id, e.u AS user_id, e.v AS friend_id, r.event_id AS reply_id,
       epoch_us(r.event_at) - epoch_us(e.event_at) AS wait_micros
FROM adds e
LEFT JOIN adds r
    ON r.u = e.v AND r.v = e.u AND r.event_at BETWEEN e.event_at AND e.event_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY r.event_at, r.event_id) = 1
