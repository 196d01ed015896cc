WITH folded AS (
    SELECT user_id, birth_date,
           lower(trim(regexp_replace(COLUMNS('first_name|street|city|state'), ' +', ' ', 'g'), ' '))
    FROM user_profiles
),
copies AS (
    SELECT user_id,
           min(user_id) OVER (PARTITION BY first_name, street, city, state, birth_date) AS original_id
    FROM folded
    WHERE birth_date IS NOT NULL AND COLUMNS('first_name|street|city|state') <> ''
    QUALIFY user_id > original_id
)
SELECT user_id, original_id, count(x.v) AS listed, count(y.v) AS shared
FROM copies
LEFT JOIN links x ON x.u = user_id
LEFT JOIN links y ON y.u = original_id AND y.v = x.v
GROUP BY ALL
