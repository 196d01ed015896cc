SELECT user_id, changed_at AS deleted_at,
       user_id IN (SELECT user_id FROM user_profiles) AS had_profile,
       (SELECT count(*) FROM friend_links l WHERE l.user_id = c.user_id) AS own_rows,
       (SELECT count(*) FROM friend_links l
        WHERE l.friend_id = c.user_id AND l.user_id IS DISTINCT FROM l.friend_id) AS other_rows
FROM last_changes c
WHERE kind = 'delete'
