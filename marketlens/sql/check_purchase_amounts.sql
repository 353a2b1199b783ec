WITH m AS (SELECT max(drop_month) AS s FROM members)
SELECT p.* FROM purchases p, m
WHERE p.purchase_amount <= 0
   OR (p.purchase_amount IS NULL AND p.purchase_date >= m.s AND p.purchase_date < m.s + INTERVAL 1 MONTH)
