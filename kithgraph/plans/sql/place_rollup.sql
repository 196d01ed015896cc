WITH residents AS (
    SELECT state, city, age, coalesce(degree, 0) AS degree
    FROM user_profiles LEFT JOIN ages USING (user_id) LEFT JOIN degrees ON u = user_id
),
grains AS (
    SELECT 'city' AS grain, * FROM residents
    UNION ALL SELECT 'state', state, NULL, age, degree FROM residents
    UNION ALL SELECT 'all', NULL, NULL, age, degree FROM residents
)
SELECT grain, state, city, count(*) AS user_count, count(*) FILTER (degree = 0) AS friendless,
       avg(degree) AS mean_friends, avg(age) AS mean_age, median(age) AS median_age
FROM grains
GROUP BY ALL
