WITH ev AS (
    SELECT impression_date AS d, 1 AS i, user_id AS u, 0 AS c, 0 AS p, NULL::DECIMAL(28,9) AS amt FROM impressions
    UNION ALL SELECT click_date, 0, NULL, 1, 0, NULL FROM listing_clicks
    UNION ALL SELECT purchase_date, 0, NULL, 0, 1, CAST(purchase_amount AS DECIMAL(28,9)) FROM purchases
)
SELECT d AS metric_date, CAST(sum(i) AS BIGINT) AS impressions, count(DISTINCT u) AS daily_active_users,
       CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(p) AS BIGINT) AS purchases,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(38,9)) AS gross_merchandise_value
FROM ev WHERE d IS NOT NULL GROUP BY d
