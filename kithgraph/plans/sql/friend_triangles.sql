SELECT a AS user_a, b AS user_b, c AS user_c,
       CASE WHEN count(started_at) = 3 THEN max(started_at) END AS closed_at
FROM (SELECT *, unnest([a, a, b]) AS u, unnest([b, c, c]) AS v FROM triangles)
JOIN friends USING (u, v)
GROUP BY a, b, c
