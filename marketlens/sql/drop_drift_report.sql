WITH cells AS (
    SELECT 'members' AS table_name, * FROM (SELECT drop_month, COLUMNS(* EXCLUDE drop_month)::VARCHAR FROM members) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE drop_month))
    UNION ALL SELECT 'listings', * FROM (SELECT drop_month, COLUMNS(* EXCLUDE drop_month)::VARCHAR FROM listings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE drop_month))
    UNION ALL SELECT 'search_events', * FROM (SELECT drop_month, COLUMNS(* EXCLUDE drop_month)::VARCHAR FROM search_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE drop_month))
    UNION ALL SELECT 'impressions', * FROM (SELECT drop_month, COLUMNS(* EXCLUDE drop_month)::VARCHAR FROM impressions) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE drop_month))
    UNION ALL SELECT 'listing_clicks', * FROM (SELECT drop_month, COLUMNS(* EXCLUDE drop_month)::VARCHAR FROM listing_clicks) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE drop_month))
    UNION ALL SELECT 'purchases', * FROM (SELECT drop_month, COLUMNS(* EXCLUDE drop_month)::VARCHAR FROM purchases) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE drop_month))
    UNION ALL SELECT 'notifications', * FROM (SELECT drop_month, COLUMNS(* EXCLUDE drop_month)::VARCHAR FROM notifications) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE drop_month))
    UNION ALL SELECT 'lifecycle_events', * FROM (SELECT drop_month, COLUMNS(* EXCLUDE drop_month)::VARCHAR FROM lifecycle_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE drop_month))
),
drops AS (
    SELECT table_name, column_name, drop_month, count(*) AS n, count(*) - count(value) AS nulls,
           lag(drop_month) OVER (PARTITION BY table_name, column_name ORDER BY drop_month) AS previous
    FROM cells GROUP BY table_name, column_name, drop_month
),
held AS (SELECT table_name, column_name, drop_month, value, count(*) AS n FROM cells GROUP BY ALL),
pairs AS (
    SELECT d.table_name, d.column_name, d.drop_month, v.value, sum(CASE WHEN v.drop_month = d.drop_month THEN v.n ELSE 0 END) AS now,
           sum(CASE WHEN v.drop_month = d.previous THEN v.n ELSE 0 END) AS before
    FROM drops d JOIN held v ON v.table_name = d.table_name AND v.column_name = d.column_name AND v.drop_month IN (d.drop_month, d.previous)
    WHERE d.previous IS NOT NULL GROUP BY ALL
),
listed AS (
    SELECT table_name, column_name, drop_month, sum(abs(now / all_now - before / all_before)) / 2 AS shift
    FROM (SELECT *, sum(now) OVER w AS all_now, sum(before) OVER w AS all_before FROM pairs
          WHERE (table_name, column_name) IN (('listings', 'status'), ('lifecycle_events', 'event_type'), ('notifications', 'type'), ('notifications', 'channel'),
                ('purchases', 'payment_method'), ('members', 'account_type'), ('members', 'signup_channel'), ('members', 'device_type'), ('members', 'status'))
          WINDOW w AS (PARTITION BY table_name, column_name, drop_month))
    GROUP BY ALL
),
measured AS (
    SELECT table_name, column_name, drop_month, max(abs(now / nullif(all_now, 0) - before / nullif(all_before, 0))) AS shift
    FROM (SELECT table_name, column_name, drop_month, sum(now) OVER s AS now, sum(before) OVER s AS before, sum(now) OVER w AS all_now, sum(before) OVER w AS all_before
          FROM pairs WHERE value IS NOT NULL AND column_name IN ('price', 'position', 'purchase_amount', 'platform_fee')
          WINDOW w AS (PARTITION BY table_name, column_name, drop_month), s AS (PARTITION BY table_name, column_name, drop_month ORDER BY TRY_CAST(value AS DOUBLE)))
    GROUP BY ALL
)
SELECT d.table_name, d.column_name, d.drop_month, d.n AS rows, d.n / p.n - 1 AS rows_change, d.nulls / d.n AS null_share,
       d.nulls / d.n - p.nulls / p.n AS null_share_change, coalesce(l.shift, m.shift) AS shift
FROM drops d LEFT JOIN drops p ON p.table_name = d.table_name AND p.column_name = d.column_name AND p.drop_month = d.previous
LEFT JOIN listed l ON l.table_name = d.table_name AND l.column_name = d.column_name AND l.drop_month = d.drop_month
LEFT JOIN measured m ON m.table_name = d.table_name AND m.column_name = d.column_name AND m.drop_month = d.drop_month
