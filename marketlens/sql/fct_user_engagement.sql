WITH {{staging}},
ev AS (
    SELECT user_id, search_date AS d, 1 AS s, 0 AS c, 0 AS p, NULL::DECIMAL(28,9) AS amt FROM stg_search_events
    UNION ALL SELECT user_id, click_date, 0, 1, 0, NULL FROM stg_clicks
    UNION ALL SELECT buyer_id, purchase_date, 0, 0, 1, purchase_amount FROM stg_purchases
)
SELECT user_id, d AS activity_date, CAST(sum(s) AS BIGINT) AS searches, CAST(sum(c) AS BIGINT) AS clicks,
       CAST(sum(p) AS BIGINT) AS purchases, CAST(coalesce(sum(amt), 0) AS DECIMAL(38,9)) AS purchase_amount
FROM ev WHERE user_id IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2
