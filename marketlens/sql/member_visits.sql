WITH {{staging}},
actions AS (
    SELECT user_id, searched_at AS t, 1 AS s, 0 AS i, 0 AS c, 0 AS p, 0 AS amount FROM stg_search_events
    UNION ALL SELECT user_id, impression_timestamp, 0, 1, 0, 0, 0 FROM stg_impressions
    UNION ALL SELECT user_id, click_timestamp, 0, 0, 1, 0, 0 FROM stg_clicks
    UNION ALL SELECT buyer_id, purchase_timestamp, 0, 0, 0, 1, purchase_amount FROM stg_purchases
),
marked AS (
    SELECT *, CASE WHEN t <= lag(t) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
    FROM actions WHERE user_id IS NOT NULL AND t IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY t)
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM marked)
SELECT user_id, min(t) AS visit_start, max(t) AS visit_end, CAST(sum(s) AS BIGINT) AS searches, CAST(sum(i) AS BIGINT) AS impressions,
       CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(p) AS BIGINT) AS purchases, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,9)) AS purchase_amount
FROM numbered GROUP BY user_id, visit
