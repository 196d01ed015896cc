SELECT u AS user_id, min(age) AS min_friend_age FROM links JOIN ages ON ages.user_id = v GROUP BY u
