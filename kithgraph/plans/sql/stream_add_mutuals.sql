WITH adds AS (SELECT * FROM edits WHERE kind = 'add' AND u <> v),
shared AS (
    SELECT event_id, count(*) AS n
    FROM adds e
    JOIN friends x ON x.u = greatest(e.u, e.v)
    SEMI JOIN friends y ON y.u = least(e.u, e.v) AND y.v = x.v
    GROUP BY event_id
)
SELECT event_id, e.u AS user_id, e.v AS friend_id, coalesce(n, 0) AS common_friends,
       back.u IS NOT NULL AS listed_back, first_name, state
FROM adds e
LEFT JOIN shared USING (event_id)
LEFT JOIN links back ON back.u = e.v AND back.v = e.u
LEFT JOIN user_profiles p ON p.user_id = e.u
