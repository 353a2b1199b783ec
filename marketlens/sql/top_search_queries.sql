WITH {{staging}},
g AS (
    SELECT date_trunc('month', search_date)::DATE AS search_month, query_normalized,
           count(*) AS searches, count(DISTINCT user_id) AS users
    FROM stg_search_events
    WHERE search_date IS NOT NULL AND query_normalized IS NOT NULL AND query_normalized <> ''
    GROUP BY 1, 2
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY search_month
                                 ORDER BY searches DESC, query_normalized COLLATE "binary" ASC) AS rnk
    FROM g
)
SELECT search_month, CAST(rnk AS BIGINT) AS rank, query_normalized, searches, users FROM r WHERE rnk <= 10
