SELECT request_id, x.v AS introducer_id, least(x.common_friends, y.common_friends) AS strength
FROM pair_requests
ANTI JOIN friends f ON f.u = user_id AND f.v = other_id
JOIN ties x ON x.u = user_id
JOIN ties y ON y.u = other_id AND y.v = x.v
WHERE user_id <> other_id
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY strength DESC, introducer_id) = 1
