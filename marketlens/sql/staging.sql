-- Staged tables over the raw feed views, in DuckDB SQL. The monthly key is
-- md5('<id>-<yyyy-MM>') with a fixed token standing in for a null part.
stg_users AS (
    SELECT CAST(user_id AS BIGINT) AS user_id, email, signup_date, signup_ts AS signup_at,
           country, city, age_group, CAST(is_seller AS BOOLEAN) AS is_seller, account_type,
           signup_channel, device_type, CAST(marketing_opt_in AS BOOLEAN) AS marketing_opt_in,
           CAST(is_verified AS BOOLEAN) AS is_verified, status,
           TIMESTAMP '2026-03-01 00:00:00' AS _stg_loaded_at
    FROM members
),
stg_items AS (
    SELECT md5(coalesce(CAST(item_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(listed_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS item_key,
           CAST(item_id AS BIGINT) AS item_id, CAST(seller_id AS BIGINT) AS seller_id, title, category,
           CAST(price AS DECIMAL(28,9)) AS price, currency, condition, listed_date,
           created_ts AS listed_timestamp, status,
           CASE WHEN status = 'sold' THEN CAST(listed_date + INTERVAL 7 DAY AS DATE) END AS sold_date,
           TIMESTAMP '2026-03-01 00:00:00' AS _stg_loaded_at
    FROM listings
),
stg_search_events AS (
    SELECT md5(coalesce(CAST(search_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(search_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS search_key,
           CAST(search_id AS BIGINT) AS search_id, CAST(user_id AS BIGINT) AS user_id,
           query AS search_query,
           lower(regexp_replace(query, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS query_normalized,
           search_date, "timestamp" AS searched_at,
           TIMESTAMP '2026-03-01 00:00:00' AS _stg_loaded_at
    FROM search_events
),
stg_impressions AS (
    SELECT md5(coalesce(CAST(impression_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(impression_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS impression_key,
           md5(coalesce(CAST(item_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(impression_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS item_key,
           CAST(impression_id AS BIGINT) AS impression_id, CAST(search_id AS BIGINT) AS search_id,
           CAST(user_id AS BIGINT) AS user_id, CAST(item_id AS BIGINT) AS item_id,
           CAST(position AS BIGINT) AS position, impression_date,
           "timestamp" AS impression_timestamp,
           TIMESTAMP '2026-03-01 00:00:00' AS _stg_loaded_at
    FROM impressions
),
stg_clicks AS (
    SELECT md5(coalesce(CAST(click_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(click_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS click_key,
           md5(coalesce(CAST(item_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(click_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS item_key,
           CAST(click_id AS BIGINT) AS click_id, CAST(impression_id AS BIGINT) AS impression_id,
           CAST(search_id AS BIGINT) AS search_id, CAST(user_id AS BIGINT) AS user_id,
           CAST(item_id AS BIGINT) AS item_id, CAST(position AS BIGINT) AS position, click_date,
           click_ts AS click_timestamp,
           TIMESTAMP '2026-03-01 00:00:00' AS _stg_loaded_at
    FROM listing_clicks
),
stg_purchases AS (
    SELECT md5(coalesce(CAST(purchase_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(purchase_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS purchase_key,
           md5(coalesce(CAST(item_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(purchase_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS item_key,
           CAST(purchase_id AS BIGINT) AS purchase_id, CAST(buyer_id AS BIGINT) AS buyer_id,
           CAST(seller_id AS BIGINT) AS seller_id, CAST(item_id AS BIGINT) AS item_id,
           CAST(purchase_amount AS DECIMAL(28,9)) AS purchase_amount,
           CAST(platform_fee AS DECIMAL(28,9)) AS platform_fee,
           CAST(CAST(purchase_amount AS DOUBLE) - CAST(platform_fee AS DOUBLE) AS DECIMAL(28,9)) AS seller_payout,
           payment_method, currency, purchase_date, purchase_timestamp,
           CAST(year(purchase_date) AS BIGINT) AS purchase_year,
           CAST(month(purchase_date) AS BIGINT) AS purchase_month,
           CAST(quarter(purchase_date) AS BIGINT) AS purchase_quarter,
           strftime(purchase_date, '%Y-%m') AS purchase_year_month,
           CAST(dayofweek(purchase_date) + 1 AS BIGINT) AS purchase_day_of_week,
           TIMESTAMP '2026-03-01 00:00:00' AS _stg_loaded_at
    FROM purchases
),
stg_notifications AS (
    SELECT md5(coalesce(CAST(notification_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(sent_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS notification_key,
           CAST(notification_id AS BIGINT) AS notification_id, CAST(user_id AS BIGINT) AS user_id,
           "type" AS notification_type, channel, CAST(opened AS BOOLEAN) AS was_opened, sent_date,
           sent_ts AS sent_at, TIMESTAMP '2026-03-01 00:00:00' AS _stg_loaded_at
    FROM notifications
),
stg_lifecycle_events AS (
    SELECT md5(coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(event_date, '%Y-%m'), '_dbt_utils_surrogate_key_null_')) AS event_key,
           CAST(event_id AS BIGINT) AS event_id, CAST(user_id AS BIGINT) AS user_id, event_type,
           properties, event_date, "timestamp" AS event_at,
           TIMESTAMP '2026-03-01 00:00:00' AS _stg_loaded_at
    FROM lifecycle_events
)
