WITH {{staging}},
ev AS (
    SELECT search_date AS d, 1 AS s, 0 AS i, 0 AS c, 0 AS p FROM stg_search_events
    UNION ALL SELECT impression_date, 0, 1, 0, 0 FROM stg_impressions
    UNION ALL SELECT click_date, 0, 0, 1, 0 FROM stg_clicks
    UNION ALL SELECT purchase_date, 0, 0, 0, 1 FROM stg_purchases
),
g AS (SELECT d, sum(s) AS s, sum(i) AS i, sum(c) AS c, sum(p) AS p FROM ev WHERE d IS NOT NULL GROUP BY d)
SELECT d AS metric_date, CAST(s AS BIGINT) AS searches, CAST(i AS BIGINT) AS impressions,
       CAST(c AS BIGINT) AS clicks, CAST(p AS BIGINT) AS purchases,
       CAST(i AS DOUBLE) / nullif(s, 0) AS impressions_per_search,
       CAST(c AS DOUBLE) / nullif(i, 0) AS click_through_rate,
       CAST(p AS DOUBLE) / nullif(c, 0) AS purchase_rate
FROM g
