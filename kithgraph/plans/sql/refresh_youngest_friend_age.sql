SELECT u AS user_id, min(age) AS old_age,
       min(2019 - year(p.birth_date) - (strftime(p.birth_date, '%m%d') > '0228')::INT)::INT AS new_age
FROM links LEFT JOIN ages ON ages.user_id = v LEFT JOIN changed_profiles p ON p.user_id = v
GROUP BY u
HAVING old_age IS DISTINCT FROM new_age
