SELECT t.u AS user_a, t.v AS user_b, a.degree AS friends_a, b.degree AS friends_b, common_friends,
       common_friends / nullif(a.degree + b.degree - 2 - common_friends, 0) AS overlap,
       common_friends = 0 AS local_bridge
FROM ties t JOIN degrees a ON a.u = t.u JOIN degrees b ON b.u = t.v
WHERE t.u < t.v
