WITH new_mutuals AS (
    SELECT f.u AS user_a, f.v AS user_b, y.v AS id
    FROM edited_links f
    SEMI JOIN edited_links back ON back.u = f.v AND back.v = f.u
    JOIN edited_links y ON y.u = f.v
    SEMI JOIN edited_links x ON x.u = f.u AND x.v = y.v
    WHERE f.u < f.v
),
new_counts AS (
    SELECT user_a, user_b, count(id) AS new_count
    FROM (SELECT DISTINCT least(u, v) AS user_a, greatest(u, v) AS user_b FROM edited_links)
    LEFT JOIN new_mutuals USING (user_a, user_b)
    GROUP BY ALL
)
SELECT user_a, user_b, mutual_count AS old_count, new_count
FROM pair_counts FULL JOIN new_counts USING (user_a, user_b)
WHERE mutual_count IS DISTINCT FROM new_count
