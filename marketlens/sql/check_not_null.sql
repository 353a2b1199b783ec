WITH c AS (
    SELECT 'listings' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS failures FROM listings
    UNION ALL SELECT 'listings', 'title', count(*) FILTER (WHERE title IS NULL) FROM listings
    UNION ALL SELECT 'listings', 'category', count(*) FILTER (WHERE category IS NULL) FROM listings
    UNION ALL SELECT 'listings', 'price', count(*) FILTER (WHERE price IS NULL) FROM listings
    UNION ALL SELECT 'lifecycle_events', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM lifecycle_events
    UNION ALL SELECT 'notifications', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM notifications
    UNION ALL SELECT 'purchases', 'buyer_id', count(*) FILTER (WHERE buyer_id IS NULL) FROM purchases
    UNION ALL SELECT 'purchases', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM purchases
    UNION ALL SELECT 'purchases', 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM purchases
    UNION ALL SELECT 'purchases', 'purchase_amount', count(*) FILTER (WHERE purchase_amount IS NULL) FROM purchases
    UNION ALL SELECT 'search_events', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM search_events
    UNION ALL SELECT 'search_events', 'query', count(*) FILTER (WHERE query IS NULL) FROM search_events
    UNION ALL SELECT 'members', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM members
)
SELECT table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
