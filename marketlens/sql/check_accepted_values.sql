WITH v AS (
    SELECT 'listings' AS table_name, 'status' AS column_name, status AS value,
           status IN ('active', 'sold', 'removed') AS ok FROM listings
    UNION ALL SELECT 'lifecycle_events', 'event_type', event_type,
           event_type IN ('activation', 'purchase', 'listing_created', 'profile_completed') FROM lifecycle_events
    UNION ALL SELECT 'notifications', 'type', "type",
           "type" IN ('new_message', 'price_drop', 'promo', 'reactivation', 'item_sold') FROM notifications
    UNION ALL SELECT 'notifications', 'channel', channel, channel IN ('email', 'push', 'sms') FROM notifications
    UNION ALL SELECT 'purchases', 'payment_method', payment_method,
           payment_method IN ('credit_card', 'paypal', 'google_pay', 'apple_pay') FROM purchases
    UNION ALL SELECT 'members', 'account_type', account_type, account_type IN ('basic', 'premium') FROM members
    UNION ALL SELECT 'members', 'signup_channel', signup_channel,
           signup_channel IN ('direct', 'email', 'organic_search', 'paid_ads', 'social_media', 'referral') FROM members
    UNION ALL SELECT 'members', 'device_type', device_type, device_type IN ('mobile', 'desktop', 'tablet') FROM members
    UNION ALL SELECT 'members', 'status', status, status IN ('active', 'inactive', 'suspended') FROM members
)
SELECT table_name, column_name, value, count(*) AS n_records FROM v
WHERE value IS NOT NULL AND NOT ok GROUP BY 1, 2, 3
