WITH candidates AS (
    SELECT x.u AS user_id, y.v AS candidate_id, count(*) AS common_friends
    FROM friends x JOIN friends y ON y.u = x.v AND y.v <> x.u
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, candidate_id)::INT AS place,
       candidate_id, common_friends
FROM candidates
ANTI JOIN links x ON x.u = user_id AND x.v = candidate_id
ANTI JOIN links y ON y.v = user_id AND y.u = candidate_id
QUALIFY place <= 10
