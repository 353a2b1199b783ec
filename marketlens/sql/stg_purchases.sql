WITH {{staging}}
SELECT * FROM stg_purchases
