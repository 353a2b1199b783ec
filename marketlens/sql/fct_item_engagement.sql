WITH {{staging}},
imp AS (SELECT item_key, impression_date AS d, count(*) AS n, count(DISTINCT user_id) AS users
        FROM stg_impressions GROUP BY 1, 2),
clk AS (SELECT item_key, click_date AS d, count(*) AS n, count(DISTINCT user_id) AS users
        FROM stg_clicks GROUP BY 1, 2),
ie AS (
    SELECT coalesce(imp.item_key, clk.item_key) AS item_key, coalesce(imp.d, clk.d) AS event_date,
           coalesce(imp.n, 0) AS impressions, coalesce(imp.users, 0) AS unique_viewers,
           coalesce(clk.n, 0) AS clicks, coalesce(clk.users, 0) AS unique_clickers
    FROM imp FULL OUTER JOIN clk ON imp.item_key = clk.item_key AND imp.d = clk.d
)
SELECT ie.item_key, ie.event_date, i.seller_id, i.category, i.title, i.price, ie.impressions,
       ie.unique_viewers, ie.clicks, ie.unique_clickers,
       CAST(ie.clicks AS DOUBLE) / nullif(ie.impressions, 0) AS click_through_rate,
       TIMESTAMP '2026-03-01 00:00:00' AS updated_at
FROM ie LEFT JOIN stg_items i ON i.item_key = ie.item_key
