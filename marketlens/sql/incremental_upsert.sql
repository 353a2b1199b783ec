WITH m AS (SELECT max(drop_month) AS month FROM members),
tagged AS (
    SELECT CAST(user_id AS BIGINT) AS user_id, email, signup_date, signup_ts AS signup_at, country, city,
           age_group, CAST(is_seller AS BOOLEAN) AS is_seller, account_type, signup_channel, device_type,
           CAST(marketing_opt_in AS BOOLEAN) AS marketing_opt_in, CAST(is_verified AS BOOLEAN) AS is_verified,
           status, TIMESTAMP '2026-03-01 00:00:00' AS _stg_loaded_at, drop_month
    FROM members
),
b AS (SELECT tagged.* EXCLUDE (drop_month) FROM tagged, m WHERE tagged.drop_month = m.month),
old AS (SELECT tagged.* EXCLUDE (drop_month) FROM tagged, m WHERE tagged.drop_month < m.month)
SELECT * FROM old WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM b WHERE user_id IS NOT NULL)
UNION ALL SELECT * FROM b
