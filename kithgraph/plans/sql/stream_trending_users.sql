WITH counted AS (
    SELECT time_bucket(INTERVAL 6 HOURS, event_at) - to_hours(back) AS window_start,
           v AS friend_id, count(DISTINCT u) AS adders
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM edits WHERE kind = 'add' AND u <> v)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY adders DESC, friend_id)::INT AS place,
       friend_id, adders
FROM counted
QUALIFY place <= 10
