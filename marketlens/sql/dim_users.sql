WITH {{staging}},
ev AS (
    SELECT user_id, min(event_date) AS first_d, max(event_date) AS last_d,
           count(DISTINCT event_date) AS days
    FROM stg_lifecycle_events GROUP BY user_id
),
bp AS (
    SELECT buyer_id, count(*) AS n, sum(purchase_amount) AS v, min(purchase_date) AS first_p,
           max(purchase_date) AS last_p
    FROM stg_purchases GROUP BY buyer_id
),
sl AS (
    SELECT seller_id, count(*) AS n,
           count(DISTINCT CASE WHEN status = 'sold' THEN item_id END) AS sold,
           sum(CASE WHEN status = 'sold' THEN price END) AS rev
    FROM stg_items GROUP BY seller_id
)
SELECT u.user_id, u.signup_date, u.country, u.city, u.age_group, u.account_type, u.signup_channel,
       u.device_type, u.marketing_opt_in, u.is_verified, u.status,
       coalesce(ev.first_d, u.signup_date) AS first_seen_at, ev.last_d AS last_seen_at,
       ev.days AS days_active,
       coalesce(bp.n, 0) AS total_purchases,
       CAST(coalesce(bp.v, 0) AS DECIMAL(38,9)) AS buyer_lifetime_value,
       bp.first_p AS first_purchase_date, bp.last_p AS last_purchase_date,
       coalesce(sl.n, 0) AS total_listings, coalesce(sl.sold, 0) AS items_sold,
       CAST(coalesce(sl.rev, 0) AS DECIMAL(38,9)) AS seller_total_revenue,
       CASE WHEN bp.n > 0 AND sl.n > 0 THEN 'Buyer & Seller' WHEN bp.n > 0 THEN 'Buyer Only'
            WHEN sl.n > 0 THEN 'Seller Only' ELSE 'Inactive' END AS user_segment,
       CASE WHEN DATE '2026-03-01' - coalesce(ev.last_d, u.signup_date) <= 30 THEN 'Active'
            WHEN DATE '2026-03-01' - coalesce(ev.last_d, u.signup_date) <= 90 THEN 'At Risk'
            ELSE 'Churned' END AS activity_status,
       TIMESTAMP '2026-03-01 00:00:00' AS updated_at
FROM stg_users u
LEFT JOIN ev ON ev.user_id = u.user_id
LEFT JOIN bp ON bp.buyer_id = u.user_id
LEFT JOIN sl ON sl.seller_id = u.user_id
