WITH {{staging}}
SELECT purchase_key, purchase_id, purchase_date, purchase_amount FROM stg_purchases WHERE purchase_amount < 0
