WITH m AS (SELECT max(drop_month) AS s FROM members)
SELECT p.* FROM purchases p, m
WHERE p.purchase_date >= m.s AND p.purchase_date < m.s + INTERVAL 1 MONTH
  AND (p.buyer_id IS NULL OR NOT EXISTS (SELECT 1 FROM members u WHERE u.user_id = p.buyer_id))
