SELECT *
FROM (SELECT u AS user_id FROM export_items UNION SELECT user_id FROM export_profiles)
LEFT JOIN export_youngest USING (user_id)
