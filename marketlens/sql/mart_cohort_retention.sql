WITH {{staging}},
uc AS (SELECT user_id, date_trunc('month', signup_date)::DATE AS cohort_month FROM stg_users),
ua AS (SELECT user_id, date_trunc('month', event_date)::DATE AS activity_month
       FROM stg_lifecycle_events GROUP BY 1, 2),
ca AS (
    SELECT uc.cohort_month, ua.activity_month, count(DISTINCT ua.user_id) AS active_users
    FROM uc JOIN ua ON uc.user_id = ua.user_id GROUP BY 1, 2
),
cs AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM uc GROUP BY 1)
SELECT ca.cohort_month, cs.cohort_size, ca.activity_month,
       CAST(date_diff('month', ca.cohort_month, ca.activity_month) AS BIGINT) AS months_since_signup,
       ca.active_users, CAST(ca.active_users AS DOUBLE) / nullif(cs.cohort_size, 0) AS retention_rate,
       TIMESTAMP '2026-03-01 00:00:00' AS updated_at
FROM ca JOIN cs ON ca.cohort_month = cs.cohort_month
