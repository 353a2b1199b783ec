WITH {{staging}},
query_of AS (
    SELECT search_id, date_trunc('month', search_date) AS month, min(query_normalized) AS q FROM stg_search_events
    WHERE search_id IS NOT NULL AND search_date IS NOT NULL GROUP BY ALL
),
bought AS (SELECT row_number() OVER () AS row_id, *, date_trunc('month', purchase_date) AS month FROM stg_purchases),
last_click AS (
    SELECT b.row_id, c.search_id FROM bought b
    JOIN stg_clicks c ON c.user_id = b.buyer_id AND c.item_id = b.item_id AND date_trunc('month', c.click_date) = b.month
                     AND c.click_timestamp <= b.purchase_timestamp
    QUALIFY row_number() OVER (PARTITION BY b.row_id ORDER BY c.click_timestamp DESC, c.click_id DESC, c.search_id DESC NULLS LAST) = 1
),
measured AS (
    SELECT query_normalized AS q, 1 AS s, 0 AS i, 0 AS c, 0 AS p, 0 AS amount FROM stg_search_events
    UNION ALL SELECT q.q, 0, 1, 0, 0, 0 FROM stg_impressions e
              LEFT JOIN query_of q ON q.search_id = e.search_id AND q.month = date_trunc('month', e.impression_date)
    UNION ALL SELECT q.q, 0, 0, 1, 0, 0 FROM stg_clicks e
              LEFT JOIN query_of q ON q.search_id = e.search_id AND q.month = date_trunc('month', e.click_date)
    UNION ALL SELECT q.q, 0, 0, 0, 1, b.purchase_amount FROM bought b
              LEFT JOIN last_click l USING (row_id) LEFT JOIN query_of q ON q.search_id = l.search_id AND q.month = b.month
)
SELECT q AS query_normalized, CAST(sum(s) AS BIGINT) AS searches, CAST(sum(i) AS BIGINT) AS impressions, CAST(sum(c) AS BIGINT) AS clicks,
       CAST(sum(p) AS BIGINT) AS purchases, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,9)) AS revenue
FROM measured GROUP BY q
