WITH birthdays AS (
    SELECT user_id AS v, first_name, (2019 - year(birth_date))::INT AS turning,
           ('2019-' || replace(strftime(birth_date, '%m-%d'), '02-29', '03-01'))::DATE AS birthday
    FROM user_profiles
    WHERE year(birth_date) < 2019
)
SELECT u AS user_id, v AS friend_id, first_name, birthday, turning
FROM friends JOIN birthdays USING (v)
WHERE birthday BETWEEN DATE '2019-02-28' AND DATE '2019-03-06'
