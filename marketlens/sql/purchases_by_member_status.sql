WITH versions AS ({{query:members_snapshot_scd2}}),
{{staging}}
SELECT p.purchase_key, p.purchase_date, p.purchase_amount, p.buyer_id, b.status AS buyer_status, b.account_type AS buyer_account_type,
       p.seller_id, s.status AS seller_status, s.account_type AS seller_account_type
FROM stg_purchases p
LEFT JOIN versions b ON b.user_id = p.buyer_id AND b.valid_from <= p.purchase_date AND (b.valid_to IS NULL OR b.valid_to > p.purchase_date)
LEFT JOIN versions s ON s.user_id = p.seller_id AND s.valid_from <= p.purchase_date AND (s.valid_to IS NULL OR s.valid_to > p.purchase_date)
