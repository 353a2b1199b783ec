SELECT 'stg_users' AS table_name, count(*) AS row_count FROM members
UNION ALL SELECT 'stg_items', count(*) FROM listings
UNION ALL SELECT 'stg_search_events', count(*) FROM search_events
UNION ALL SELECT 'stg_impressions', count(*) FROM impressions
UNION ALL SELECT 'stg_clicks', count(*) FROM listing_clicks
UNION ALL SELECT 'stg_purchases', count(*) FROM purchases
UNION ALL SELECT 'stg_notifications', count(*) FROM notifications
UNION ALL SELECT 'stg_lifecycle_events', count(*) FROM lifecycle_events
UNION ALL SELECT 'dim_users', count(*) FROM ({{query:dim_users}})
UNION ALL SELECT 'dim_items', count(*) FROM ({{query:dim_items}})
UNION ALL SELECT 'fct_purchases', count(*) FROM ({{query:fct_purchases}})
UNION ALL SELECT 'fct_item_engagement', count(*) FROM ({{query:fct_item_engagement}})
UNION ALL SELECT 'mart_daily_metrics', count(*) FROM ({{query:mart_daily_metrics}})
UNION ALL SELECT 'mart_cohort_retention', count(*) FROM ({{query:mart_cohort_retention}})
UNION ALL SELECT 'mart_seller_performance', count(*) FROM ({{query:mart_seller_performance}})
UNION ALL SELECT 'mart_category_performance', count(*) FROM ({{query:mart_category_performance}})
