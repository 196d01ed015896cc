WITH compared AS (
    SELECT u AS user_id,
           count(*) FILTER (in_old AND in_new) AS kept,
           count(*) FILTER (in_old IS NULL) AS added,
           count(*) FILTER (in_new IS NULL) AS dropped
    FROM (SELECT u, v, true AS in_old FROM export_links)
    FULL JOIN (SELECT u, v, true AS in_new FROM links) USING (u, v)
    GROUP BY ALL
)
SELECT user_id,
       CASE WHEN user_id NOT IN (SELECT u FROM export_links) THEN 'appeared'
            WHEN user_id NOT IN (SELECT u FROM links) THEN 'vanished'
            ELSE 'edited' END AS outcome,
       kept, added, dropped
FROM compared
WHERE added > 0 OR dropped > 0
