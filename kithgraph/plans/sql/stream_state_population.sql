WITH residents AS (
    SELECT 'start' AS moment, p.state, q.user_id IS NULL AS alone, q.state AS other_state
    FROM user_profiles p LEFT JOIN changed_profiles q ON q.user_id = p.user_id
    UNION ALL
    SELECT 'end', q.state, p.user_id IS NULL, p.state
    FROM changed_profiles q LEFT JOIN user_profiles p ON q.user_id = p.user_id
)
SELECT state, count(*) FILTER (moment = 'start') AS start_users,
       count(*) FILTER (moment = 'end' AND alone) AS joined,
       count(*) FILTER (moment = 'start' AND alone) AS departed,
       count(*) FILTER (moment = 'end' AND moved) AS moved_in,
       count(*) FILTER (moment = 'start' AND moved) AS moved_out,
       count(*) FILTER (moment = 'end') AS end_users
FROM (SELECT *, NOT alone AND state IS DISTINCT FROM other_state AS moved FROM residents)
GROUP BY state
