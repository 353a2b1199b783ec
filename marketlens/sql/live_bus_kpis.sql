WITH parsed AS (SELECT topic, "timestamp" AS sent_at, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS v FROM bus_messages),
carried AS (
    SELECT topic, sent_at, CAST(coalesce(v->>'user_id', v->>'buyer_id') AS BIGINT) AS user_id, CAST(v->>'item_id' AS BIGINT) AS item_id,
           CAST(CASE topic WHEN 'impressions' THEN v->>'impression_id' WHEN 'clicks' THEN v->>'click_id' ELSE v->>'purchase_id' END AS BIGINT) AS event_id,
           CAST(CASE topic WHEN 'impressions' THEN v->>'timestamp' WHEN 'clicks' THEN v->>'click_ts' ELSE v->>'purchase_timestamp' END AS TIMESTAMP) AS event_at,
           CAST(CASE topic WHEN 'impressions' THEN v->>'impression_date' WHEN 'clicks' THEN v->>'click_date' ELSE v->>'purchase_date' END AS DATE) AS event_date,
           CAST(CAST(v->>'purchase_amount' AS DOUBLE) AS DECIMAL(38,9)) AS amount
    FROM parsed WHERE topic IN ('impressions', 'clicks', 'purchases')
),
events AS (
    SELECT topic, event_id, user_id, item_id, event_at, event_date, amount, min(sent_at) > event_at + INTERVAL 1 HOUR AS late
    FROM carried WHERE event_id IS NOT NULL AND event_at IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT date_trunc('hour', event_at) AS hour,
       count(*) FILTER (NOT late AND topic = 'impressions') AS impressions, count(*) FILTER (NOT late AND topic = 'clicks') AS clicks,
       count(*) FILTER (NOT late AND topic = 'purchases') AS purchases, count(DISTINCT user_id) FILTER (NOT late) AS active_users,
       CAST(coalesce(sum(amount) FILTER (NOT late), 0) AS DECIMAL(38,9)) AS revenue, count(*) FILTER (late) AS late_events
FROM events GROUP BY 1
