WITH {{staging}}
SELECT p.purchase_key, p.purchase_id, p.item_key AS item_id, p.buyer_id AS user_id,
       i.seller_id, p.purchase_date, p.purchase_year, p.purchase_month, p.purchase_quarter,
       p.purchase_year_month, p.purchase_day_of_week, p.purchase_amount, p.platform_fee,
       p.seller_payout, p.payment_method, i.title, i.category, i.condition,
       TIMESTAMP '2026-03-01 00:00:00' AS updated_at
FROM stg_purchases p LEFT JOIN stg_items i ON i.item_key = p.item_key
