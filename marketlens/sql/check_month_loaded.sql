WITH m AS (SELECT max(drop_month) AS s FROM members),
c AS (
    SELECT 'purchases' AS table_name, count(*) AS n FROM purchases, m
     WHERE purchase_date >= m.s AND purchase_date < m.s + INTERVAL 1 MONTH
    UNION ALL SELECT 'listing_clicks', count(*) FROM listing_clicks, m
     WHERE click_date >= m.s AND click_date < m.s + INTERVAL 1 MONTH
    UNION ALL SELECT 'impressions', count(*) FROM impressions, m
     WHERE impression_date >= m.s AND impression_date < m.s + INTERVAL 1 MONTH
    UNION ALL SELECT 'search_events', count(*) FROM search_events, m
     WHERE search_date >= m.s AND search_date < m.s + INTERVAL 1 MONTH
)
SELECT table_name, CAST(n AS BIGINT) AS row_count, n > 0 AS already_loaded FROM c
