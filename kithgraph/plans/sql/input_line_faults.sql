WITH bad_entries AS (
    SELECT line_no
    FROM (SELECT line_no, unnest(string_split(nullif(rtrim(f[2], ','), ''), ',')) AS item
          FROM adjacency_fields)
    WHERE NOT regexp_full_match(item, ' *[+-]?[0-9]+ *') OR try_cast(item AS BIGINT) IS NULL
),
judged AS (
    SELECT 'adjacency' AS origin, line_no,
           CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                WHEN len(f) = 1 AND has_owner THEN 'no_friends'
                WHEN len(f) <> 2 THEN 'field_count'
                WHEN NOT has_owner THEN 'bad_id'
                WHEN line_no IN (FROM bad_entries) THEN 'bad_entry' END AS fault,
           line
    FROM (SELECT *, regexp_full_match(f[1], ' *[+-]?[0-9]+ *')
                    AND try_cast(f[1] AS BIGINT) IS NOT NULL AS has_owner
          FROM adjacency_fields)
    UNION ALL
    SELECT 'profile', line_no,
           CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                WHEN len(f) <> 10 THEN 'field_count'
                WHEN user_id IS NULL THEN 'bad_id'
                WHEN birth_date IS NULL THEN 'bad_date' END,
           line
    FROM profile_fields
)
SELECT * FROM judged WHERE fault IS NOT NULL
