SELECT user_a, user_b,
       CASE WHEN user_a = user_b THEN 'self'
            WHEN y.u IS NULL THEN 'a_only'
            WHEN x.u IS NULL THEN 'b_only'
            ELSE 'both' END AS relation,
       x.listed_at AS a_listed_at, y.listed_at AS b_listed_at
FROM (SELECT DISTINCT least(u, v) AS user_a, greatest(u, v) AS user_b FROM links)
LEFT JOIN links x ON x.u = user_a AND x.v = user_b
LEFT JOIN links y ON y.u = user_b AND y.v = user_a
