WITH totals AS (
    SELECT (SELECT count(DISTINCT id) FROM (SELECT unnest([u, v]) AS id FROM links WHERE u <> v))
               AS user_count,
           (SELECT count(*) FROM links WHERE u <> v) AS link_count,
           (SELECT count(*) FROM friends WHERE u < v) AS friendships,
           (SELECT coalesce(max(degree), 0) FROM degrees) AS max_friends,
           (SELECT count(*) FROM triangles) AS triangles,
           (SELECT coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT FROM degrees) AS wedges
)
SELECT user_count, link_count, friendships, 2 * friendships / nullif(link_count, 0) AS reciprocity,
       max_friends, triangles, wedges, 3 * triangles / nullif(wedges, 0) AS transitivity
FROM totals
