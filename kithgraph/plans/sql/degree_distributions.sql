WITH amounts AS (
    SELECT 'list_length' AS measure, count(*) AS amount FROM links GROUP BY u
    UNION ALL SELECT 'listed_by', count(*) FROM links GROUP BY v
    UNION ALL SELECT 'mutual_count', mutual_count FROM pair_counts
)
SELECT measure, amount, count(*) AS frequency, any_value(share) AS share_at_least
FROM (SELECT *, cume_dist() OVER (PARTITION BY measure ORDER BY amount DESC) AS share FROM amounts)
GROUP BY measure, amount
