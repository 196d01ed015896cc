SELECT p.user_a, p.user_b, f.user_a IS NOT NULL AS reciprocal, mutual_count
FROM export_pairs p LEFT JOIN export_friends f ON f.user_a = p.user_a AND f.user_b = p.user_b
