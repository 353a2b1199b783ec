WITH {{staging}},
imp AS (SELECT item_key, impression_date AS d, count(*) AS n, count(DISTINCT user_id) AS users
        FROM stg_impressions WHERE impression_date IS NOT NULL GROUP BY 1, 2),
clk AS (SELECT item_key, click_date AS d, count(*) AS n, count(DISTINCT user_id) AS users
        FROM stg_clicks WHERE click_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(imp.item_key, clk.item_key) AS item_key, coalesce(imp.d, clk.d) AS event_date,
       coalesce(imp.n, 0) AS impressions, coalesce(imp.users, 0) AS unique_viewers,
       coalesce(clk.n, 0) AS clicks, coalesce(clk.users, 0) AS unique_clickers
FROM imp FULL OUTER JOIN clk ON imp.item_key = clk.item_key AND imp.d = clk.d
