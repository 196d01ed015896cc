WITH cut AS (
    SELECT u, v, ((row_number() OVER (PARTITION BY u ORDER BY v) + 99) // 100)::INT AS piece
    FROM (SELECT u, v FROM links UNION SELECT v, u FROM links)
    WHERE u <> v
)
SELECT cut.u AS user_id, piece,
       concat(cut.u, chr(9), string_agg(cut.v, ',' ORDER BY cut.v)) AS line,
       (count(*) - count(links.u))::INT AS repaired
FROM cut LEFT JOIN links ON links.u = cut.u AND links.v = cut.v
GROUP BY cut.u, piece
