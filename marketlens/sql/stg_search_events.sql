WITH {{staging}}
SELECT * FROM stg_search_events
