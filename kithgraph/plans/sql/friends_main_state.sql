WITH by_state AS (
    SELECT u, state, count(*) AS n
    FROM friends JOIN user_profiles ON user_id = v
    WHERE state IS NOT NULL
    GROUP BY ALL
)
SELECT u AS user_id, sum(n)::BIGINT AS located, count(*) AS state_count,
       first(s.state ORDER BY n DESC, s.state) AS main_state, max(n) / sum(n) AS main_share,
       sum(n * (s.state = own.state)::INT) / sum(n) AS own_share
FROM by_state s LEFT JOIN user_profiles own ON own.user_id = u
GROUP BY u
