WITH m AS (SELECT max(drop_month) AS s FROM members)
SELECT m.s AS month, CAST(count(u.user_id) AS BIGINT) AS new_users, count(u.user_id) > 0 AS passed
FROM m LEFT JOIN members u ON u.signup_date >= m.s AND u.signup_date < m.s + INTERVAL 1 MONTH
GROUP BY m.s
