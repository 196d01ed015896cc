SELECT id AS user_id, count(*) AS pair_count, count(*) FILTER (mutual_count = 1) AS sole_count
FROM export_mutuals JOIN export_pairs USING (user_a, user_b)
GROUP BY id
