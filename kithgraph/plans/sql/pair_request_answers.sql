SELECT request_id,
       CASE WHEN user_id IS NULL OR other_id IS NULL THEN 'invalid'
            WHEN user_id = other_id THEN 'same_user'
            WHEN x.u IS NOT NULL AND y.u IS NOT NULL THEN 'friends'
            WHEN x.u IS NOT NULL OR y.u IS NOT NULL THEN 'one_way'
            ELSE 'unlinked' END AS relation,
       coalesce(mutual_count, 0) AS mutual_count, friends
FROM pair_requests
LEFT JOIN links x ON x.u = user_id AND x.v = other_id
LEFT JOIN links y ON y.u = other_id AND y.v = user_id
LEFT JOIN named_mutuals ON user_a = least(user_id, other_id) AND user_b = greatest(user_id, other_id)
