WITH edited AS (
    SELECT least(u, v) AS user_a, greatest(u, v) AS user_b,
           count(*) AS edits, max(event_at) AS last_event_at
    FROM edits
    WHERE u <> v
    GROUP BY ALL
),
relations AS (
    SELECT moment, least(u, v) AS a, greatest(u, v) AS b,
           CASE WHEN count(*) = 2 THEN 'both' WHEN bool_or(u < v) THEN 'a_only' ELSE 'b_only' END
               AS relation
    FROM (SELECT 'old' AS moment, u, v FROM links UNION ALL SELECT 'new', u, v FROM edited_links)
    GROUP BY moment, a, b
)
SELECT user_a, user_b, coalesce(x.relation, 'none') AS old_relation,
       coalesce(y.relation, 'none') AS new_relation, edits, last_event_at
FROM edited
LEFT JOIN relations x ON x.moment = 'old' AND x.a = user_a AND x.b = user_b
LEFT JOIN relations y ON y.moment = 'new' AND y.a = user_a AND y.b = user_b
