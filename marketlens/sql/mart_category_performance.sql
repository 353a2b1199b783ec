WITH {{staging}},
imp AS (SELECT item_key, impression_date AS d, count(*) AS n FROM stg_impressions GROUP BY 1, 2),
clk AS (SELECT item_key, click_date AS d, count(*) AS n FROM stg_clicks GROUP BY 1, 2),
ie0 AS (
    SELECT coalesce(imp.item_key, clk.item_key) AS item_key, coalesce(imp.n, 0) AS impressions,
           coalesce(clk.n, 0) AS clicks,
           CAST(coalesce(clk.n, 0) AS DOUBLE) / nullif(coalesce(imp.n, 0), 0) AS ctr
    FROM imp FULL OUTER JOIN clk ON imp.item_key = clk.item_key AND imp.d = clk.d
),
-- the stored item-day fact: one row per item-day and matching listing row
ie AS (SELECT ie0.* FROM ie0 LEFT JOIN stg_items li ON li.item_key = ie0.item_key),
cl AS (
    SELECT category, title AS sub_category, count(*) AS total_listings,
           count(CASE WHEN status = 'active' THEN 1 END) AS active_listings,
           count(CASE WHEN status = 'sold' THEN 1 END) AS sold_listings,
           count(CASE WHEN status = 'removed' THEN 1 END) AS removed_listings,
           CAST(round(sum(price) / count(price), 9) AS DECIMAL(38,9)) AS avg_price
    FROM stg_items GROUP BY category, title
),
cs AS (
    SELECT i.category, i.title AS sub_category, count(DISTINCT p.purchase_id) AS total_sales,
           sum(p.purchase_amount) AS total_revenue,
           CAST(round(sum(p.purchase_amount) / count(p.purchase_amount), 9) AS DECIMAL(38,9)) AS avg_sale_price,
           avg(p.purchase_date - i.listed_date) AS avg_days
    FROM stg_purchases p JOIN stg_items i ON p.item_key = i.item_key GROUP BY 1, 2
),
ce AS (
    SELECT i.category, i.title AS sub_category, sum(ie.impressions) AS imps, sum(ie.clicks) AS clks,
           avg(ie.ctr) AS ctr
    FROM ie JOIN stg_items i ON ie.item_key = i.item_key GROUP BY 1, 2
)
SELECT cl.category, cl.sub_category, cl.total_listings, cl.active_listings, cl.sold_listings,
       cl.removed_listings,
       CAST(cl.sold_listings AS DOUBLE) / nullif(cl.total_listings, 0) AS sell_through_rate,
       cl.avg_price,
       CAST(coalesce(cs.avg_sale_price, 0) AS DECIMAL(38,9)) AS avg_sale_price,
       coalesce(cs.total_sales, 0) AS total_sales,
       CAST(coalesce(cs.total_revenue, 0) AS DECIMAL(38,9)) AS total_revenue,
       CAST(coalesce(cs.avg_days, 0) AS DOUBLE) AS avg_days_to_sell,
       CAST(coalesce(ce.imps, 0) AS BIGINT) AS total_impressions,
       CAST(coalesce(ce.clks, 0) AS BIGINT) AS total_clicks,
       coalesce(ce.ctr, 0) AS avg_click_through_rate,
       CAST(cs.total_sales AS DOUBLE) / nullif(ce.clks, 0) AS click_to_purchase_rate,
       TIMESTAMP '2026-03-01 00:00:00' AS updated_at
FROM cl
LEFT JOIN cs ON cl.category = cs.category AND cl.sub_category = cs.sub_category
LEFT JOIN ce ON cl.category = ce.category AND cl.sub_category = ce.sub_category
