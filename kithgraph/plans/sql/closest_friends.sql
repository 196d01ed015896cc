SELECT u AS user_id,
       row_number() OVER (PARTITION BY u ORDER BY common_friends DESC, v)::INT AS place,
       v AS friend_id, common_friends, first_name, state
FROM ties LEFT JOIN user_profiles p ON p.user_id = v
QUALIFY place <= 3
