WITH members AS (SELECT DISTINCT group_id, user_id AS u FROM group_members WHERE user_id IS NOT NULL),
arcs AS (
    SELECT m.group_id, f.u, f.v, other.u IS NOT NULL AS inside
    FROM members m JOIN friends f USING (u)
    LEFT JOIN members other ON other.group_id = m.group_id AND other.u = f.v
),
counts AS (
    SELECT group_id, kind,
           (SELECT count(*) FROM members m WHERE m.group_id = g.group_id) AS member_count,
           (SELECT count(*) // 2 FROM arcs a WHERE a.group_id = g.group_id AND inside) AS inside_friendships,
           (SELECT count(*) FROM arcs a WHERE a.group_id = g.group_id AND NOT inside) AS leaving_friendships,
           (SELECT count(DISTINCT a.u)
            FROM arcs a JOIN common c USING (u, v) JOIN members m ON m.group_id = a.group_id AND m.u = c.w
            WHERE a.group_id = g.group_id AND inside) AS in_triangle
    FROM known_groups g
)
SELECT *, inside_friendships / nullif(member_count * (member_count - 1) / 2, 0) AS density,
       leaving_friendships / nullif(2 * inside_friendships + leaving_friendships, 0) AS leaving_share
FROM counts
