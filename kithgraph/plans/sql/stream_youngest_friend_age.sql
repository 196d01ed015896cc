SELECT u AS user_id, min(age) AS min_friend_age, first(v ORDER BY age, v) AS friend_id
FROM edited_links JOIN ages ON ages.user_id = v
GROUP BY u
