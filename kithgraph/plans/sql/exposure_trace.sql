WITH RECURSIVE adds AS (SELECT u, v, event_at FROM edits WHERE kind = 'add' AND u <> v),
sources AS (SELECT user_id FROM account_reviews WHERE is_fake),
last_adds AS (
    SELECT * FROM adds WHERE u IN (FROM sources)
    UNION
    SELECT adds.* FROM last_adds JOIN adds ON adds.u = last_adds.v AND adds.event_at >= last_adds.event_at
)
SELECT v AS user_id, event_at AS exposed_at, u AS via_id
FROM last_adds
WHERE v NOT IN (FROM sources)
QUALIFY row_number() OVER (PARTITION BY v ORDER BY event_at, u) = 1
