WITH c AS (SELECT * FROM listing_clicks WHERE user_id % 10 = 0),
p AS (SELECT * FROM purchases WHERE buyer_id % 10 = 0),
n AS (SELECT * FROM notifications WHERE user_id % 10 = 0),
e AS (SELECT * FROM lifecycle_events WHERE user_id % 10 = 0),
i AS (
    SELECT * FROM impressions WHERE coalesce(user_id % 10 = 0, false)
       OR (impression_id, date_trunc('month', impression_date)) IN (SELECT (impression_id, date_trunc('month', click_date)) FROM c WHERE impression_id IS NOT NULL AND click_date IS NOT NULL)
),
s AS (
    SELECT * FROM search_events WHERE coalesce(user_id % 10 = 0, false)
       OR (search_id, date_trunc('month', search_date)) IN (
           SELECT (search_id, date_trunc('month', click_date)) FROM c WHERE search_id IS NOT NULL AND click_date IS NOT NULL
           UNION ALL SELECT (search_id, date_trunc('month', impression_date)) FROM i WHERE search_id IS NOT NULL AND impression_date IS NOT NULL)
),
l AS (
    SELECT * FROM listings WHERE coalesce(seller_id % 10 = 0, false)
       OR (item_id, date_trunc('month', listed_date)) IN (
           SELECT (item_id, date_trunc('month', click_date)) FROM c WHERE item_id IS NOT NULL AND click_date IS NOT NULL
           UNION ALL SELECT (item_id, date_trunc('month', impression_date)) FROM i WHERE item_id IS NOT NULL AND impression_date IS NOT NULL
           UNION ALL SELECT (item_id, date_trunc('month', purchase_date)) FROM p WHERE item_id IS NOT NULL AND purchase_date IS NOT NULL)
),
m AS (
    SELECT * FROM members WHERE user_id % 10 = 0 OR user_id IN (
        SELECT user_id FROM c UNION ALL SELECT buyer_id FROM p UNION ALL SELECT seller_id FROM p UNION ALL SELECT user_id FROM n
        UNION ALL SELECT user_id FROM e UNION ALL SELECT user_id FROM i UNION ALL SELECT user_id FROM s UNION ALL SELECT seller_id FROM l)
)
SELECT 'members' AS table_name, (SELECT count(*) FROM members) AS rows_total, (SELECT count(*) FROM m) AS rows_kept
UNION ALL SELECT 'listings', (SELECT count(*) FROM listings), (SELECT count(*) FROM l)
UNION ALL SELECT 'search_events', (SELECT count(*) FROM search_events), (SELECT count(*) FROM s)
UNION ALL SELECT 'impressions', (SELECT count(*) FROM impressions), (SELECT count(*) FROM i)
UNION ALL SELECT 'listing_clicks', (SELECT count(*) FROM listing_clicks), (SELECT count(*) FROM c)
UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases), (SELECT count(*) FROM p)
UNION ALL SELECT 'notifications', (SELECT count(*) FROM notifications), (SELECT count(*) FROM n)
UNION ALL SELECT 'lifecycle_events', (SELECT count(*) FROM lifecycle_events), (SELECT count(*) FROM e)
