SELECT 'mutual_friends_job' AS report, 0 AS place,
       concat(user_a, ',', user_b, chr(9), mutual_friends) AS line
FROM export_pairs
UNION ALL
SELECT 'top_mutual_pairs_job',
       row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b)::INT AS place,
       concat(user_a, ',', user_b, chr(9), mutual_count)
FROM export_pairs
QUALIFY place <= 10
UNION ALL
SELECT 'pair_friend_profiles_job', 0, concat(user_a, ',', user_b, chr(9), friends)
FROM export_pair_labels
UNION ALL
SELECT 'top_youngest_friend_age_job',
       row_number() OVER (ORDER BY min_friend_age DESC, user_id)::INT AS place,
       chr(9) || concat_ws(',', first_name, street, city, state, min_friend_age) || '.0'
FROM export_youngest
QUALIFY place <= 10
