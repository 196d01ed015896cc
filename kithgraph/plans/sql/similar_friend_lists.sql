WITH entries AS (
    SELECT u, v, count(*) OVER (PARTITION BY u) AS size FROM links QUALIFY size >= 5
),
compared AS (
    SELECT x.u AS user_a, y.u AS user_b, count(*) AS shared, x.size + y.size - count(*) AS combined
    FROM entries x JOIN entries y ON y.v = x.v AND x.u < y.u
    GROUP BY x.u, y.u, x.size, y.size
)
SELECT *, shared / combined AS similarity FROM compared WHERE 5 * shared >= 4 * combined
