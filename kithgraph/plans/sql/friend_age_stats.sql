SELECT u AS user_id, count(*) AS listed, count(age) AS aged, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS mean_age, median(age) AS median_age,
       first(v ORDER BY birth_date DESC, v) FILTER (age IS NOT NULL) AS youngest_id
FROM links LEFT JOIN ages ON ages.user_id = v
GROUP BY u
