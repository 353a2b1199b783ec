WITH {{staging}},
v AS (SELECT item_key, count(*) AS n, count(DISTINCT user_id) AS users FROM stg_impressions GROUP BY 1),
c AS (SELECT item_key, count(*) AS n, count(DISTINCT user_id) AS users FROM stg_clicks GROUP BY 1)
SELECT i.item_key, i.seller_id, i.title, i.category, i.condition, i.price, i.listed_date, i.status,
       i.sold_date, coalesce(v.users, 0) AS unique_viewers, coalesce(v.n, 0) AS total_views,
       coalesce(c.users, 0) AS unique_clickers, coalesce(c.n, 0) AS total_clicks,
       CAST(c.n AS DOUBLE) / nullif(v.n, 0) AS click_through_rate,
       CAST(i.sold_date - i.listed_date AS BIGINT) AS days_to_sell,
       TIMESTAMP '2026-03-01 00:00:00' AS updated_at
FROM stg_items i LEFT JOIN v ON v.item_key = i.item_key LEFT JOIN c ON c.item_key = i.item_key
