SELECT row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b)::INT AS place, *
FROM pair_counts
QUALIFY place <= 10
