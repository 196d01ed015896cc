SELECT row_number() OVER (ORDER BY min_friend_age DESC, user_id)::INT AS place, *
FROM export_youngest
QUALIFY place <= 10
