WITH {{staging}},
keys AS (SELECT DISTINCT item_key FROM stg_items),
ev AS (
    SELECT 'impressions' AS table_name, date_trunc('month', impression_date)::DATE AS event_month, item_key FROM stg_impressions
    UNION ALL SELECT 'clicks', date_trunc('month', click_date)::DATE, item_key FROM stg_clicks
    UNION ALL SELECT 'purchases', date_trunc('month', purchase_date)::DATE, item_key FROM stg_purchases
)
SELECT table_name, event_month, count(*) AS events,
       count(*) FILTER (WHERE item_key NOT IN (SELECT item_key FROM keys)) AS unmatched
FROM ev GROUP BY 1, 2
