WITH {{staging}}
SELECT notification_type, channel, count(*) AS sent,
       count(*) FILTER (WHERE was_opened) AS opened,
       CAST(count(*) FILTER (WHERE was_opened) AS DOUBLE) / count(*) AS open_rate
FROM stg_notifications GROUP BY 1, 2
