WITH beyond AS (
    SELECT x.u, y.v FROM friends x JOIN friends y ON y.u = x.v AND y.v <> x.u
    EXCEPT
    SELECT u, v FROM friends
)
SELECT u AS user_id, degree AS friend_count, count(v) AS second_degree
FROM degrees LEFT JOIN beyond USING (u)
GROUP BY ALL
