WITH {{staging}},
i AS (SELECT position, count(*) AS n FROM stg_impressions GROUP BY 1),
c AS (SELECT position, count(*) AS n FROM stg_clicks GROUP BY 1),
p AS (SELECT position FROM i UNION SELECT position FROM c)
SELECT p.position, coalesce(i.n, 0) AS impressions, coalesce(c.n, 0) AS clicks,
       CAST(coalesce(c.n, 0) AS DOUBLE) / nullif(coalesce(i.n, 0), 0) AS click_through_rate
FROM p LEFT JOIN i ON i.position IS NOT DISTINCT FROM p.position
       LEFT JOIN c ON c.position IS NOT DISTINCT FROM p.position
