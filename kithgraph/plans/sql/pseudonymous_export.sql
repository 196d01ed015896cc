WITH aliases AS (
    SELECT user_id, row_number() OVER (ORDER BY sha256('release-1:' || user_id)) - 1 AS alias, state,
           (floor(year(birth_date) / 10) * 10)::INT AS decade,
           count(*) OVER (PARTITION BY state, floor(year(birth_date) / 10)) >= 10 AS shown
    FROM (SELECT u AS user_id FROM links UNION SELECT v FROM links UNION SELECT user_id FROM user_profiles)
    LEFT JOIN user_profiles USING (user_id)
)
SELECT own.alias AS user_alias, other.alias AS friend_alias,
       if(own.shown, own.state, NULL) AS state, if(own.shown, own.decade, NULL) AS birth_decade
FROM aliases own
LEFT JOIN links ON u = own.user_id
LEFT JOIN aliases other ON other.user_id = v
