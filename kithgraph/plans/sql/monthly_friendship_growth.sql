WITH monthly AS (
    SELECT date_trunc('month', started_at)::DATE AS month_start,
           count(*) FILTER (u < v) AS new_friendships,
           count(DISTINCT u) FILTER (started_at = first_at) AS new_users
    FROM (SELECT *, min(started_at) OVER (PARTITION BY u) AS first_at FROM friends)
    WHERE started_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(new_friendships) OVER (ORDER BY month_start)::BIGINT AS total_friendships,
       sum(new_users) OVER (ORDER BY month_start)::BIGINT AS total_users,
       2 * total_friendships / total_users AS mean_friends
FROM monthly
