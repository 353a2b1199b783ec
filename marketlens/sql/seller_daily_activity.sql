WITH {{staging}},
l AS (SELECT seller_id, listed_date AS d, count(*) AS n FROM stg_items
      WHERE seller_id IS NOT NULL AND listed_date IS NOT NULL GROUP BY 1, 2),
owners AS (SELECT DISTINCT item_key, seller_id FROM stg_items WHERE seller_id IS NOT NULL),
s AS (SELECT o.seller_id, p.purchase_date AS d, count(DISTINCT p.purchase_key) AS n, sum(p.purchase_amount) AS rev
      FROM stg_purchases p JOIN owners o ON o.item_key = p.item_key
      WHERE p.item_id IS NOT NULL AND p.purchase_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(l.seller_id, s.seller_id) AS seller_id, coalesce(l.d, s.d) AS activity_date,
       coalesce(l.n, 0) AS new_listings, coalesce(s.n, 0) AS sales,
       CAST(coalesce(s.rev, 0) AS DECIMAL(38,9)) AS revenue
FROM l FULL OUTER JOIN s ON l.seller_id = s.seller_id AND l.d = s.d
