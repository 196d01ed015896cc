SELECT u AS user_id, coalesce(list(v ORDER BY v) FILTER (v IS NOT NULL), []) AS friends
FROM (SELECT DISTINCT u FROM export_items) LEFT JOIN export_links USING (u)
GROUP BY u
