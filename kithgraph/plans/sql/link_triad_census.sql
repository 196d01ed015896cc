WITH sides AS (
    SELECT u, v, CASE WHEN count(*) = 2 THEN '=' ELSE min(way) END AS way
    FROM (SELECT u, v, '>' AS way FROM links UNION ALL SELECT v, u, '<' FROM links)
    WHERE u <> v
    GROUP BY ALL
),
-- The links from A to B, from B to C and from A to C.
patterns(pattern, ways) AS (
    VALUES ('021D', '<>-'), ('021U', '><-'), ('021C', '>>-'), ('111D', '=<-'), ('111U', '=>-'),
           ('201', '==-'), ('030T', '>>>'), ('030C', '>><'), ('120D', '<>='), ('120U', '><='),
           ('120C', '>>='), ('210', '>=='), ('300', '===')
),
namings AS (
    SELECT DISTINCT list_sort([ab.u, ab.v, bc.v]) AS users, ab.way || bc.way || coalesce(ac.way, '-') AS ways
    FROM sides ab
    JOIN sides bc ON bc.u = ab.v AND bc.v <> ab.u
    LEFT JOIN sides ac ON ac.u = ab.u AND ac.v = bc.v
)
SELECT pattern, count(users) AS triads, triads / nullif(sum(triads) OVER (), 0) AS triad_share
FROM patterns LEFT JOIN namings USING (ways)
GROUP BY pattern
