WITH ends AS (
    SELECT a.state AS own, b.state AS other
    FROM friends JOIN user_profiles a ON a.user_id = u JOIN user_profiles b ON b.user_id = v
    WHERE a.state IS NOT NULL AND b.state IS NOT NULL
),
chance AS (
    SELECT sum(share * share) AS e
    FROM (SELECT count(*) / sum(count(*)) OVER () AS share FROM ends GROUP BY own)
)
SELECT 'friend_count' AS trait, count(*) // 2 AS friendships,
       nullif(corr(a.degree, b.degree), 'nan') AS coefficient
FROM friends f JOIN degrees a ON a.u = f.u JOIN degrees b ON b.u = f.v
UNION ALL
SELECT 'age', count(*) // 2, nullif(corr(a.age, b.age), 'nan')
FROM friends JOIN ages a ON a.user_id = u JOIN ages b ON b.user_id = v
UNION ALL
SELECT 'state', count(*) // 2, (avg((own = other)::INT) - (FROM chance)) / nullif(1 - (FROM chance), 0)
FROM ends
