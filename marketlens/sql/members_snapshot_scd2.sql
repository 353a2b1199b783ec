WITH {{staging}},
m AS (
    SELECT CAST(user_id AS BIGINT) AS user_id, email, signup_date, signup_ts AS signup_at, country, city,
           age_group, CAST(is_seller AS BOOLEAN) AS is_seller, account_type, signup_channel, device_type,
           CAST(marketing_opt_in AS BOOLEAN) AS marketing_opt_in, CAST(is_verified AS BOOLEAN) AS is_verified,
           status, drop_month
    FROM members
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, drop_month
        ORDER BY signup_at DESC NULLS LAST, user_id DESC NULLS LAST, email DESC NULLS LAST,
                 signup_date DESC NULLS LAST, signup_at DESC NULLS LAST, country DESC NULLS LAST,
                 city DESC NULLS LAST, age_group DESC NULLS LAST, is_seller DESC NULLS LAST,
                 account_type DESC NULLS LAST, signup_channel DESC NULLS LAST, device_type DESC NULLS LAST,
                 marketing_opt_in DESC NULLS LAST, is_verified DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM m
),
picked AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
marked AS (
    SELECT *, lag(struct_pack(user_id, email, signup_date, signup_at, country, city, age_group, is_seller,
                               account_type, signup_channel, device_type, marketing_opt_in, is_verified, status))
                  OVER (PARTITION BY user_id ORDER BY drop_month) AS prev,
              struct_pack(user_id, email, signup_date, signup_at, country, city, age_group, is_seller,
                          account_type, signup_channel, device_type, marketing_opt_in, is_verified, status) AS cur
    FROM picked
),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT user_id, email, signup_date, signup_at, country, city, age_group, is_seller, account_type,
       signup_channel, device_type, marketing_opt_in, is_verified, status, drop_month AS valid_from,
       lead(drop_month) OVER (PARTITION BY user_id ORDER BY drop_month) AS valid_to,
       lead(drop_month) OVER (PARTITION BY user_id ORDER BY drop_month) IS NULL AS is_current
FROM starts
