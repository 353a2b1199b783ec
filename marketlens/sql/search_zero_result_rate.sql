WITH {{staging}},
shown AS (
    SELECT DISTINCT md5(coalesce(CAST(search_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
                        coalesce(strftime(impression_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS search_key
    FROM stg_impressions WHERE search_id IS NOT NULL
)
SELECT search_date AS metric_date, count(*) AS searches,
       count(*) FILTER (WHERE search_key NOT IN (SELECT search_key FROM shown)) AS searches_without_results,
       CAST(count(*) FILTER (WHERE search_key NOT IN (SELECT search_key FROM shown)) AS DOUBLE) / count(*) AS zero_result_rate
FROM stg_search_events WHERE search_date IS NOT NULL GROUP BY 1
