WITH {{staging}}
SELECT * FROM stg_notifications
