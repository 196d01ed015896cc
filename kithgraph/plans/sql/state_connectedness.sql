WITH located AS (
    SELECT user_id, state, count(*) OVER (PARTITION BY state) AS users FROM user_profiles
)
SELECT a.state AS state_a, b.state AS state_b, count(*) AS friendships,
       a.users AS users_a, b.users AS users_b,
       count(*) / CASE WHEN a.state = b.state THEN a.users * (a.users - 1) // 2
                       ELSE a.users * b.users END AS connectedness
FROM friends JOIN located a ON a.user_id = u JOIN located b ON b.user_id = v
WHERE a.state < b.state OR (a.state = b.state AND u < v)
GROUP BY a.state, b.state, a.users, b.users
