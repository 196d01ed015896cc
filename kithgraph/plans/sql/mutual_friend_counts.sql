SELECT user_a, user_b, u IS NOT NULL AS reciprocal, mutual_count
FROM pair_counts LEFT JOIN friends ON u = user_a AND v = user_b
