SELECT 'null_id' AS check_name, count(*) AS checked,
       count(*) FILTER (user_id IS NULL OR friend_id IS NULL) AS failed
FROM friend_links
UNION ALL
SELECT 'repeated_link', count(*), count(*) - (SELECT count(*) FROM links)
FROM friend_links WHERE user_id IS NOT NULL AND friend_id IS NOT NULL
UNION ALL
SELECT 'self_link', count(*), count(*) FILTER (u = v) FROM links
UNION ALL
SELECT 'one_way', count(*), count(*) - (SELECT count(*) FROM friends) FROM links WHERE u <> v
UNION ALL
SELECT 'owner_without_profile', count(DISTINCT u), count(DISTINCT u) - count(DISTINCT user_id)
FROM links LEFT JOIN user_profiles ON user_id = u
UNION ALL
SELECT 'friend_without_profile', count(DISTINCT v), count(DISTINCT v) - count(DISTINCT user_id)
FROM links LEFT JOIN user_profiles ON user_id = v
UNION ALL
SELECT 'profile_without_list', count(*), count(*) FILTER (user_id NOT IN (SELECT u FROM links))
FROM user_profiles
UNION ALL
SELECT 'unusable_birth_date', count(*),
       count(*) FILTER (birth_date IS NULL OR birth_date > DATE '2019-02-28')
FROM user_profiles
