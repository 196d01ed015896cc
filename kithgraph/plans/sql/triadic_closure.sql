WITH counted AS (
    SELECT year(f.started_at)::INT AS start_year,
           count(*) FILTER (x.started_at < f.started_at AND y.started_at < f.started_at) AS prior_common
    FROM friends f
    LEFT JOIN common c ON c.u = f.u AND c.v = f.v
    LEFT JOIN friends x ON x.u = f.u AND x.v = c.w
    LEFT JOIN friends y ON y.u = f.v AND y.v = c.w
    WHERE f.u < f.v AND f.started_at IS NOT NULL
    GROUP BY f.u, f.v, f.started_at
)
SELECT start_year, prior_common, count(*) AS friendships,
       count(*) / sum(count(*)) OVER (PARTITION BY start_year) AS year_share
FROM counted
GROUP BY start_year, prior_common
