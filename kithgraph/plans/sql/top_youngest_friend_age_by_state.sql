SELECT user_id, state,
       row_number() OVER (PARTITION BY state ORDER BY min_friend_age DESC, user_id)::INT AS place,
       first_name, street, city, min_friend_age
FROM (SELECT u, min(age) AS min_friend_age FROM links JOIN ages ON user_id = v GROUP BY u)
JOIN user_profiles ON user_id = u
QUALIFY place <= 10
