WITH {{staging}},
m AS (SELECT DISTINCT seller_id, date_trunc('month', listed_date)::DATE AS activity_month
      FROM stg_items WHERE seller_id IS NOT NULL AND listed_date IS NOT NULL),
f AS (SELECT seller_id, min(activity_month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, s.cohort_size, m.activity_month,
       CAST(date_diff('month', f.cohort_month, m.activity_month) AS BIGINT) AS months_since_first_listing,
       count(*) AS active_sellers, CAST(count(*) AS DOUBLE) / s.cohort_size AS retention_rate
FROM m JOIN f ON m.seller_id = f.seller_id JOIN s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, s.cohort_size, m.activity_month
