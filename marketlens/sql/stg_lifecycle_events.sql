WITH {{staging}}
SELECT * FROM stg_lifecycle_events
