WITH {{staging}}
SELECT * FROM stg_clicks
