SELECT row_number() OVER (ORDER BY min_friend_age DESC, user_id)::INT AS place,
       user_id, first_name, street, city, state, min_friend_age
FROM (SELECT u, min(age) AS min_friend_age FROM links JOIN ages ON user_id = v GROUP BY u)
JOIN user_profiles ON user_id = u
QUALIFY place <= 10
