WITH {{staging}},
v AS (
    SELECT 'members' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value FROM members
    UNION ALL SELECT 'stg_users', 'user_id', CAST(user_id AS VARCHAR) FROM stg_users
    UNION ALL SELECT 'stg_items', 'item_key', item_key FROM stg_items
    UNION ALL SELECT 'stg_search_events', 'search_key', search_key FROM stg_search_events
    UNION ALL SELECT 'stg_impressions', 'impression_key', impression_key FROM stg_impressions
    UNION ALL SELECT 'stg_clicks', 'click_key', click_key FROM stg_clicks
    UNION ALL SELECT 'stg_purchases', 'purchase_key', purchase_key FROM stg_purchases
    UNION ALL SELECT 'stg_notifications', 'notification_key', notification_key FROM stg_notifications
    UNION ALL SELECT 'stg_lifecycle_events', 'event_key', event_key FROM stg_lifecycle_events
)
SELECT table_name, column_name, value, count(*) AS n_records FROM v WHERE value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
