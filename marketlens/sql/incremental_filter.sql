WITH m AS (SELECT max(drop_month) AS month FROM impressions),
mark AS (SELECT max(i.impression_date) AS d FROM impressions i, m WHERE i.drop_month < m.month)
SELECT i.impression_id, i.search_id, i.user_id, i.item_id, i.position, i."timestamp", i.impression_date, i.drop_month
FROM impressions i, m, mark
WHERE i.drop_month = m.month AND (mark.d IS NULL OR i.impression_date > mark.d)
