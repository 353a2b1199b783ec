SELECT CAST(item_id AS BIGINT) AS item_id, listed_date,
       md5(coalesce(CAST(item_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(strftime(listed_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS item_key
FROM listings
