SELECT user_a, user_b, coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS mutual_friends
FROM pair_counts LEFT JOIN mutuals USING (user_a, user_b)
GROUP BY user_a, user_b
