WITH erased AS (SELECT user_id FROM last_changes WHERE kind = 'delete'),
lists AS (SELECT u, v FROM edited_links WHERE u NOT IN (FROM erased) AND v NOT IN (FROM erased)),
shared AS (
    SELECT x.u AS user_a, y.u AS user_b, x.v AS id
    FROM lists p
    JOIN lists q ON q.u = p.v AND q.v = p.u
    JOIN lists y ON y.u = p.v
    JOIN lists x ON x.u = p.u AND x.v = y.v
    WHERE p.u < p.v
),
pairs AS (
    SELECT user_a, user_b, concat(user_a, ',', user_b, chr(9)) AS head, count(id) AS mutual_count,
           string_agg(id, ',' ORDER BY id) AS ids
    FROM (SELECT DISTINCT least(u, v) AS user_a, greatest(u, v) AS user_b FROM lists)
    LEFT JOIN shared USING (user_a, user_b)
    GROUP BY ALL
),
youngest AS (
    SELECT u AS user_id, min(2019 - year(birth_date) - (strftime(birth_date, '%m%d') > '0228')::INT) AS age
    FROM lists JOIN changed_profiles ON user_id = v AND birth_date IS NOT NULL
    GROUP BY u
),
lines AS (
    SELECT 'mutual_friends_job' AS report, 0 AS place, concat(head, ids) AS line FROM pairs
    UNION ALL
    SELECT 'top_mutual_pairs_job', row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b)::INT,
           concat(head, mutual_count)
    FROM pairs
    UNION ALL
    SELECT 'pair_friend_profiles_job', 0,
           concat('0,1', chr(9), '[', string_agg(concat(first_name, ':', state), ',' ORDER BY id), ']')
    FROM shared JOIN changed_profiles ON user_id = id
    WHERE user_a = 0 AND user_b = 1
    GROUP BY user_a
    UNION ALL
    SELECT 'top_youngest_friend_age_job', row_number() OVER (ORDER BY age DESC, user_id)::INT,
           concat(chr(9), first_name, ',', street, ',', city, ',', state, ',', age, '.0')
    FROM youngest JOIN changed_profiles USING (user_id)
)
SELECT report, place, translate(line, chr(13) || chr(10), '  ') AS line FROM lines WHERE place <= 10
