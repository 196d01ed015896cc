WITH homes AS (
    SELECT event_id, id,
           CASE WHEN c.kind = 'upsert' THEN c.state WHEN c.kind IS NULL THEN p.state END AS state
    FROM (SELECT event_id, event_at, unnest([u, v]) AS id FROM edits)
    LEFT JOIN user_profiles p ON p.user_id = id
    LEFT JOIN changes c ON c.user_id = id AND changed_at <= event_at
    QUALIFY row_number() OVER (PARTITION BY event_id, id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT a.state AS user_state, b.state AS friend_state,
       count(*) FILTER (kind = 'add') AS adds, count(*) FILTER (kind = 'remove') AS removes
FROM edits e
JOIN homes a ON a.event_id = e.event_id AND a.id = u
JOIN homes b ON b.event_id = e.event_id AND b.id = v
GROUP BY ALL
