WITH shared AS (
    SELECT request_id, count(*) AS n, sum(1 / ln(d.degree)) AS weight
    FROM pair_requests
    JOIN friends x ON x.u = greatest(user_id, other_id)
    SEMI JOIN friends y ON y.u = least(user_id, other_id) AND y.v = x.v
    JOIN degrees d ON d.u = x.v
    WHERE user_id <> other_id
    GROUP BY request_id
)
SELECT request_id, coalesce(n, 0) AS common_friends,
       coalesce(n / (a.degree + b.degree - n), 0) AS jaccard,
       coalesce(weight, 0) AS adamic_adar,
       coalesce(a.degree * b.degree, 0) AS degree_product
FROM pair_requests
LEFT JOIN shared USING (request_id)
LEFT JOIN degrees a ON a.u = user_id
LEFT JOIN degrees b ON b.u = other_id
WHERE user_id <> other_id
