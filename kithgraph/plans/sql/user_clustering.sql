SELECT u AS user_id, degree AS friend_count, count(w) // 2 AS triangles,
       CASE WHEN degree = 1 THEN 0 ELSE count(w) / (degree * (degree - 1)) END AS clustering
FROM degrees LEFT JOIN common USING (u)
GROUP BY u, degree
