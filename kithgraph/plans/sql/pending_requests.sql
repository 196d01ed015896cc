WITH one_way AS (SELECT u, v FROM links ANTI JOIN friends USING (u, v) WHERE u <> v),
counted AS (
    SELECT o.v AS user_id, o.u AS asker_id, count(y.v) AS common_friends
    FROM one_way o
    LEFT JOIN friends x ON x.u = o.u
    LEFT JOIN friends y ON y.u = o.v AND y.v = x.v
    GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, asker_id) AS place,
       asker_id, common_friends
FROM counted
