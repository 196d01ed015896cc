-- The terms that the other definitions build on.
WITH
-- The text exports.
adjacency_fields AS (
    SELECT line_no, line, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM adjacency_lines
),
export_items AS (
    SELECT try_cast(f[1] AS BIGINT) AS u, unnest(string_split(f[2], ',')) AS item
    FROM adjacency_fields
    WHERE len(f) = 2 AND regexp_full_match(f[1], ' *[+-]?[0-9]+ *') AND try_cast(f[1] AS BIGINT) IS NOT NULL
),
export_links AS (
    SELECT DISTINCT u, try_cast(item AS BIGINT) AS v
    FROM export_items
    WHERE regexp_full_match(item, ' *[+-]?[0-9]+ *') AND try_cast(item AS BIGINT) IS NOT NULL
),
export_friends AS (
    SELECT x.u AS user_a, x.v AS user_b
    FROM export_links x JOIN export_links y ON y.u = x.v AND y.v = x.u
    WHERE x.u < x.v
),
export_mutuals AS (
    SELECT user_a, user_b, y.v AS id
    FROM export_friends
    JOIN export_links y ON y.u = user_b
    SEMI JOIN export_links x ON x.u = user_a AND x.v = y.v
),
export_pairs AS (
    SELECT user_a, user_b, count(id) AS mutual_count,
           coalesce(string_agg(id, ',' ORDER BY id), '') AS mutual_friends
    FROM (SELECT DISTINCT least(u, v) AS user_a, greatest(u, v) AS user_b FROM export_links)
    LEFT JOIN export_mutuals USING (user_a, user_b)
    GROUP BY user_a, user_b
),
profile_fields AS (
    SELECT line_no, line, f,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN try_cast(f[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f[10], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND f[10] NOT LIKE '%/0000'
                THEN try_strptime(f[10], '%m/%d/%Y')::DATE END AS birth_date
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM profile_lines)
),
export_profiles AS (
    SELECT user_id, f[2] AS first_name, f[3] AS field_2, f[4] AS street, f[5] AS city,
           f[6] AS state, f[7] AS field_6, f[8] AS field_7, f[9] AS field_8, birth_date
    FROM profile_fields
    WHERE len(f) = 10 AND user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
),
export_pair_labels AS (
    SELECT user_a, user_b,
           '[' || string_agg(first_name || ':' || state, ',' ORDER BY id) || ']' AS friends
    FROM export_mutuals JOIN export_profiles ON user_id = id
    WHERE user_a = 0 AND user_b = 1
    GROUP BY user_a, user_b
),
export_youngest AS (
    SELECT own.user_id, own.first_name, own.street, own.city, own.state,
           min(2019 - year(p.birth_date) - (strftime(p.birth_date, '%m%d') > '0228')::INT)::INT
               AS min_friend_age
    FROM export_links
    JOIN export_profiles own ON own.user_id = u
    JOIN export_profiles p ON p.user_id = v AND p.birth_date IS NOT NULL
    GROUP BY ALL
),
-- The stores. A row of friends is one direction of a friendship.
links AS (
    SELECT user_id AS u, friend_id AS v, min(timezone('UTC', listed_at)) AS listed_at
    FROM friend_links
    WHERE user_id IS NOT NULL AND friend_id IS NOT NULL
    GROUP BY ALL
),
friends AS (
    SELECT x.u, x.v,
           CASE WHEN x.listed_at <= y.listed_at THEN x.listed_at
                WHEN x.listed_at > y.listed_at THEN y.listed_at END AS offered_at,
           CASE WHEN x.listed_at <= y.listed_at THEN y.listed_at
                WHEN x.listed_at > y.listed_at THEN x.listed_at END AS started_at
    FROM links x JOIN links y ON y.u = x.v AND y.v = x.u
    WHERE x.u <> x.v
),
degrees AS (SELECT u, count(*) AS degree FROM friends GROUP BY u),
mutuals AS (
    SELECT f.u AS user_a, f.v AS user_b, y.v AS id
    FROM friends f
    JOIN links y ON y.u = f.v
    SEMI JOIN links x ON x.u = f.u AND x.v = y.v
    WHERE f.u < f.v
),
pair_counts AS (
    SELECT user_a, user_b, count(id) AS mutual_count
    FROM (SELECT DISTINCT least(u, v) AS user_a, greatest(u, v) AS user_b FROM links)
    LEFT JOIN mutuals USING (user_a, user_b)
    GROUP BY ALL
),
named_mutuals AS (
    SELECT user_a, user_b, count(*) AS mutual_count, count(user_id) AS named_count,
           '[' || string_agg(concat(first_name, ':', state), ',' ORDER BY id)
                      FILTER (user_id IS NOT NULL) || ']' AS friends
    FROM mutuals LEFT JOIN user_profiles ON user_id = id
    GROUP BY user_a, user_b
),
triangles AS (
    SELECT x.u AS a, x.v AS b, y.v AS c
    FROM friends x
    JOIN friends y ON y.u = x.v AND y.u < y.v
    SEMI JOIN friends z ON z.u = x.u AND z.v = y.v
    WHERE x.u < x.v
),
common AS (
    SELECT unnest([a, a, b, b, c, c]) AS u, unnest([b, c, a, c, a, b]) AS v,
           unnest([c, b, c, a, b, a]) AS w
    FROM triangles
),
ties AS (SELECT u, v, count(w) AS common_friends FROM friends LEFT JOIN common USING (u, v) GROUP BY ALL),
-- Ages on 2019-02-28.
ages AS (
    SELECT user_id, birth_date,
           (2019 - year(birth_date) - (strftime(birth_date, '%m%d') > '0228')::INT)::INT AS age
    FROM user_profiles
    WHERE birth_date IS NOT NULL
),
-- The change logs.
edits AS (
    SELECT DISTINCT event_id, user_id AS u, friend_id AS v, kind,
           timezone('UTC', event_at) AS event_at, timezone('UTC', arrived_at) AS arrived_at
    FROM friend_events
    WHERE COLUMNS(*) IS NOT NULL AND kind IN ('add', 'remove')
),
edited_links AS (
    SELECT * FROM links ANTI JOIN edits USING (u, v)
    UNION ALL
    SELECT u, v, event_at FROM edits
    QUALIFY row_number() OVER (PARTITION BY u, v ORDER BY event_at DESC, event_id DESC) = 1
        AND kind = 'add'
),
changes AS (
    SELECT DISTINCT * EXCLUDE (arrived_at) REPLACE (timezone('UTC', changed_at) AS changed_at)
    FROM profile_changes
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL AND kind IN ('upsert', 'delete')
),
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
),
changed_profiles AS (
    SELECT * FROM user_profiles ANTI JOIN changes USING (user_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, kind, changed_at) FROM last_changes WHERE kind = 'upsert'
)
