WITH {{staging}},
days AS (
    SELECT purchase_date AS d FROM stg_purchases UNION SELECT listed_date FROM stg_items
    UNION SELECT signup_date FROM stg_users UNION SELECT impression_date FROM stg_impressions
    UNION SELECT click_date FROM stg_clicks
),
p AS (
    SELECT purchase_date AS d, count(DISTINCT purchase_key) AS n, sum(purchase_amount) AS gmv,
           sum(platform_fee) AS fee, CAST(round(sum(purchase_amount) / count(purchase_amount), 9) AS DECIMAL(38,9)) AS aov,
           count(DISTINCT item_key) AS sold, count(DISTINCT buyer_id) AS buyers
    FROM stg_purchases GROUP BY 1
),
l AS (SELECT listed_date AS d, count(*) AS n, count(DISTINCT seller_id) AS sellers FROM stg_items GROUP BY 1),
u AS (SELECT signup_date AS d, count(*) AS n FROM stg_users GROUP BY 1),
i AS (SELECT impression_date AS d, count(*) AS n, count(DISTINCT user_id) AS dau FROM stg_impressions GROUP BY 1),
c AS (SELECT click_date AS d, count(*) AS n, count(DISTINCT user_id) AS users FROM stg_clicks GROUP BY 1)
SELECT days.d AS metric_date,
       coalesce(p.n, 0) AS purchases,
       CAST(coalesce(p.gmv, 0) AS DECIMAL(38,9)) AS gross_merchandise_value,
       CAST(coalesce(p.fee, 0) AS DECIMAL(38,9)) AS platform_revenue,
       CAST(coalesce(p.aov, 0) AS DECIMAL(38,9)) AS avg_order_value,
       coalesce(l.n, 0) AS new_listings,
       coalesce(p.sold, 0) AS items_sold,
       CAST(p.sold AS DOUBLE) / nullif(l.n, 0) AS sell_through_rate,
       coalesce(u.n, 0) AS new_users,
       coalesce(i.dau, 0) AS daily_active_users,
       coalesce(p.buyers, 0) AS buyers,
       coalesce(l.sellers, 0) AS sellers,
       coalesce(i.n, 0) AS impressions,
       coalesce(c.n, 0) AS searches,
       coalesce(c.users, 0) AS users_searching,
       TIMESTAMP '2026-03-01 00:00:00' AS updated_at
FROM days
LEFT JOIN p ON p.d = days.d LEFT JOIN l ON l.d = days.d LEFT JOIN u ON u.d = days.d
LEFT JOIN i ON i.d = days.d LEFT JOIN c ON c.d = days.d
WHERE days.d IS NOT NULL
