SELECT date_trunc('hour', event_at) AS hour_start, count(*) FILTER (kind = 'add') AS adds,
       count(*) FILTER (kind = 'remove') AS removes, count(DISTINCT u) AS active_users
FROM edits
WHERE arrived_at BETWEEN event_at - INTERVAL 24 HOURS AND event_at + INTERVAL 24 HOURS
GROUP BY ALL
