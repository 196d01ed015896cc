SELECT row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b)::INT AS place,
       user_a, user_b, mutual_count
FROM export_pairs
QUALIFY place <= 10
