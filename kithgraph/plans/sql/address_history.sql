WITH steps AS (
    SELECT user_id, NULL::TIMESTAMP AS changed_at, 'upsert' AS kind, street, city, state
    FROM user_profiles
    UNION ALL
    SELECT user_id, changed_at, kind, street, city, state FROM changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY user_id, changed_at)
),
turns AS (
    SELECT * FROM steps
    QUALIFY [kind, street, city, state] IS DISTINCT FROM
        lag([kind, street, city, state]) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
)
SELECT user_id, (count(*) FILTER (kind = 'upsert') OVER in_order)::INT AS period_no,
       street, city, state, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
QUALIFY kind = 'upsert'
