WITH {{staging}}
SELECT DISTINCT seller_id FROM stg_items
WHERE seller_id IS NOT NULL
  AND seller_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)
