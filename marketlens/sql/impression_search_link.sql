WITH {{staging}}
SELECT i.impression_key, i.user_id, s.search_key, s.query_normalized,
       CAST(CASE WHEN s.search_key IS NOT NULL
                 THEN epoch(i.impression_timestamp) - epoch(s.searched_at) END AS BIGINT) AS seconds_after_search
FROM stg_impressions i
LEFT JOIN stg_search_events s
  ON s.search_key = md5(coalesce(CAST(i.search_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
                        coalesce(strftime(i.impression_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_'))
