SELECT (floor(a.age / 10) * 10)::INT AS user_band, (floor(b.age / 10) * 10)::INT AS friend_band,
       count(*) AS links, count(*) / sum(count(*)) OVER (PARTITION BY user_band) AS band_share,
       avg(abs(a.age - b.age)) AS mean_gap
FROM friends JOIN ages a ON a.user_id = u JOIN ages b ON b.user_id = v
GROUP BY user_band, friend_band
