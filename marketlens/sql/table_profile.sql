SELECT 'clicks' AS table_name, count(*) AS row_count, min(click_date) AS earliest_date,
       max(click_date) AS latest_date
FROM listing_clicks
