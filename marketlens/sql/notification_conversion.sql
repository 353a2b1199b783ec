WITH {{staging}},
flagged AS (
    SELECT n.notification_type, n.channel, n.was_opened,
           EXISTS (SELECT 1 FROM stg_purchases p
                   WHERE p.buyer_id = n.user_id AND p.purchase_timestamp >= n.sent_at
                     AND p.purchase_timestamp <= n.sent_at + INTERVAL 7 DAY) AS converted
    FROM stg_notifications n
)
SELECT notification_type, channel, count(*) AS sent, count(*) FILTER (WHERE was_opened) AS opened,
       count(*) FILTER (WHERE converted) AS converted,
       CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS conversion_rate
FROM flagged GROUP BY 1, 2
