WITH parsed AS (SELECT topic, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS v FROM bus_messages),
bus AS (
    SELECT topic, CAST(v->>'impression_id' AS BIGINT) AS event_id, CAST(v->>'user_id' AS BIGINT) AS user_id, CAST(v->>'item_id' AS BIGINT) AS item_id,
           CAST(v->>'timestamp' AS TIMESTAMP) AS event_at, CAST(v->>'impression_date' AS DATE) AS event_date, CAST(NULL AS DECIMAL(38,9)) AS amount
    FROM parsed WHERE topic = 'impressions'
    UNION SELECT topic, CAST(v->>'click_id' AS BIGINT), CAST(v->>'user_id' AS BIGINT), CAST(v->>'item_id' AS BIGINT),
           CAST(v->>'click_ts' AS TIMESTAMP), CAST(v->>'click_date' AS DATE), NULL FROM parsed WHERE topic = 'clicks'
    UNION SELECT topic, CAST(v->>'purchase_id' AS BIGINT), CAST(v->>'buyer_id' AS BIGINT), CAST(v->>'item_id' AS BIGINT),
           CAST(v->>'purchase_timestamp' AS TIMESTAMP), CAST(v->>'purchase_date' AS DATE), CAST(CAST(v->>'purchase_amount' AS DOUBLE) AS DECIMAL(38,9))
    FROM parsed WHERE topic = 'purchases'
),
on_bus AS (SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS event_month FROM bus WHERE event_id IS NOT NULL AND event_date IS NOT NULL),
files AS (
    SELECT 'impressions' AS topic, impression_id AS event_id, user_id, item_id, "timestamp" AS event_at, impression_date AS event_date, CAST(NULL AS DECIMAL(38,9)) AS amount FROM impressions
    UNION SELECT 'clicks', click_id, user_id, item_id, click_ts, click_date, NULL FROM listing_clicks
    UNION SELECT 'purchases', purchase_id, buyer_id, item_id, purchase_timestamp, purchase_date, CAST(purchase_amount AS DECIMAL(38,9)) FROM purchases
),
in_files AS (
    SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS event_month FROM files
    WHERE date_trunc('month', event_date) BETWEEN (SELECT min(event_month) FROM on_bus) AND (SELECT max(event_month) FROM on_bus)
),
odd_ones AS (
    SELECT topic, event_month, event_id FROM (FROM on_bus EXCEPT FROM in_files)
    UNION SELECT topic, event_month, event_id FROM (FROM in_files EXCEPT FROM on_bus)
)
SELECT topic, event_month, event_id,
       CASE WHEN coalesce(b.n, 0) = 0 THEN 'missing_on_bus' WHEN coalesce(f.n, 0) = 0 THEN 'missing_in_files' ELSE 'different' END AS problem,
       coalesce(b.n, 0) AS bus_versions, coalesce(f.n, 0) AS file_versions
FROM odd_ones
LEFT JOIN (SELECT topic, event_month, event_id, count(*) AS n FROM on_bus GROUP BY ALL) b USING (topic, event_month, event_id)
LEFT JOIN (SELECT topic, event_month, event_id, count(*) AS n FROM in_files GROUP BY ALL) f USING (topic, event_month, event_id)
