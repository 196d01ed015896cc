WITH marked AS (
    SELECT *, event_at > lag(event_at) OVER (PARTITION BY u ORDER BY event_at) + INTERVAL 300 SECONDS
                  AS after_gap
    FROM edits
    WHERE kind = 'add'
)
SELECT u AS user_id, min(event_at) AS started_at, max(event_at) AS ended_at,
       count(*) AS adds, count(DISTINCT v) AS targets
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY u ORDER BY event_at) AS sitting
      FROM marked)
GROUP BY u, sitting
HAVING targets >= 20
