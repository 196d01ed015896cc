SELECT common_friends, count(*) AS friendships, count(a) AS ended, count(a) / count(*) AS ended_share
FROM ties
LEFT JOIN (SELECT DISTINCT least(u, v) AS a, greatest(u, v) AS b FROM edits WHERE kind = 'remove')
    ON a = u AND b = v
WHERE u < v
GROUP BY common_friends
