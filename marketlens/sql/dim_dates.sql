WITH d AS (
    SELECT signup_date AS d FROM members UNION ALL SELECT listed_date FROM listings
    UNION ALL SELECT search_date FROM search_events UNION ALL SELECT impression_date FROM impressions
    UNION ALL SELECT click_date FROM listing_clicks UNION ALL SELECT purchase_date FROM purchases
    UNION ALL SELECT sent_date FROM notifications UNION ALL SELECT event_date FROM lifecycle_events
),
days AS (
    SELECT CAST(g AS DATE) AS date_day
    FROM (SELECT min(d) AS lo, max(d) AS hi FROM d) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(g)
)
SELECT date_day, CAST(year(date_day) AS BIGINT) AS year, CAST(quarter(date_day) AS BIGINT) AS quarter,
       CAST(month(date_day) AS BIGINT) AS month, CAST(day(date_day) AS BIGINT) AS day_of_month,
       CAST(dayofweek(date_day) + 1 AS BIGINT) AS day_of_week, dayofweek(date_day) IN (0, 6) AS is_weekend,
       strftime(date_day, '%Y-%m') AS year_month, date_trunc('month', date_day)::DATE AS month_start
FROM days
