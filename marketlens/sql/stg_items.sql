WITH {{staging}}
SELECT * FROM stg_items
