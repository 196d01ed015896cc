WITH turns AS (
    SELECT *
    FROM (SELECT u, v, 0 AS phase, listed_at AS event_at, 0 AS event_id, 'add' AS kind FROM links
          UNION ALL
          SELECT u, v, 1, event_at, event_id, kind FROM edits)
    QUALIFY kind <> lag(kind, 1, 'remove') OVER (PARTITION BY u, v ORDER BY phase, event_at, event_id)
)
SELECT u AS user_id, v AS friend_id, (row_number() OVER in_order // 2 + 1)::INT AS period_no,
       event_at AS started_at, lead(event_at) OVER in_order AS ended_at
FROM turns
WINDOW in_order AS (PARTITION BY u, v ORDER BY phase, event_at, event_id)
QUALIFY kind = 'add'
