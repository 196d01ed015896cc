WITH counted AS (
    SELECT user_id,
           (SELECT count(*) FROM links WHERE u = user_id AND u <> v) AS lists,
           (SELECT count(*) FROM links WHERE v = user_id AND u <> v) AS listed_by,
           (SELECT count(*) FROM friends WHERE u = user_id) AS friend_count
    FROM (SELECT user_id FROM user_profiles UNION SELECT unnest([u, v]) FROM links WHERE u <> v)
)
SELECT *, rank() OVER (ORDER BY listed_by DESC) AS popularity_rank,
       (SELECT avg(degree) FROM friends f JOIN degrees d ON d.u = f.v WHERE f.u = user_id)
           AS mean_friend_count
FROM counted
