WITH {{staging}}
SELECT * FROM stg_impressions
