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
sl AS (
    SELECT seller_id, count(*) AS total_listings,
           count(CASE WHEN status = 'active' THEN 1 END) AS active_listings,
           count(CASE WHEN status = 'sold' THEN 1 END) AS sold_listings,
           CAST(round(sum(price) / count(price), 9) AS DECIMAL(38,9)) AS avg_listing_price,
           min(listed_date) AS first_listing_date, max(listed_date) AS last_listing_date
    FROM stg_items GROUP BY seller_id
),
ss AS (
    SELECT i.seller_id, count(DISTINCT p.purchase_key) AS total_sales,
           sum(p.purchase_amount) AS total_revenue,
           sum(p.purchase_amount - p.platform_fee) AS net_revenue,
           CAST(round(sum(p.purchase_amount) / count(p.purchase_amount), 9) AS DECIMAL(38,9)) AS avg_sale_price,
           min(p.purchase_timestamp) AS first_sale_date, max(p.purchase_timestamp) AS last_sale_date
    FROM stg_purchases p JOIN stg_items i ON p.item_key = i.item_key GROUP BY i.seller_id
),
se AS (
    SELECT i.seller_id, sum(ie.impressions) AS imps, sum(ie.clicks) AS clks, avg(ie.ctr) AS ctr
    FROM ie JOIN stg_items i ON ie.item_key = i.item_key GROUP BY i.seller_id
)
SELECT sl.seller_id, sl.total_listings, sl.active_listings, sl.sold_listings,
       CAST(sl.sold_listings AS DOUBLE) / nullif(sl.total_listings, 0) AS sell_through_rate,
       sl.avg_listing_price,
       coalesce(ss.total_sales, 0) AS total_sales,
       CAST(coalesce(ss.total_revenue, 0) AS DECIMAL(38,9)) AS total_revenue,
       CAST(coalesce(ss.net_revenue, 0) AS DECIMAL(38,9)) AS net_revenue,
       CAST(coalesce(ss.avg_sale_price, 0) AS DECIMAL(38,9)) AS avg_sale_price,
       CAST(coalesce(se.imps, 0) AS BIGINT) AS total_impressions,
       CAST(coalesce(se.clks, 0) AS BIGINT) AS total_clicks,
       coalesce(se.ctr, 0) AS avg_click_through_rate,
       sl.first_listing_date, sl.last_listing_date, ss.first_sale_date, ss.last_sale_date,
       CAST(DATE '2026-03-01' - sl.last_listing_date AS BIGINT) AS days_since_last_listing,
       CASE WHEN ss.total_sales >= 50 THEN 'Power Seller' WHEN ss.total_sales >= 10 THEN 'Active Seller'
            WHEN ss.total_sales >= 1 THEN 'Casual Seller' ELSE 'New Seller' END AS seller_tier,
       TIMESTAMP '2026-03-01 00:00:00' AS updated_at
FROM sl LEFT JOIN ss ON sl.seller_id = ss.seller_id LEFT JOIN se ON sl.seller_id = se.seller_id
