WITH daily AS ({{query:mart_daily_metrics}}),
days AS (SELECT CAST(unnest(range(min(metric_date), max(metric_date) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS metric_date FROM daily),
metrics AS (
    UNPIVOT (SELECT metric_date, CAST(COLUMNS(* EXCLUDE (metric_date, avg_order_value, sell_through_rate, updated_at)) AS DECIMAL(38,9)) FROM daily)
    ON COLUMNS(* EXCLUDE metric_date) INTO NAME metric VALUE value
),
valued AS (
    SELECT n.metric, d.metric_date, coalesce(m.value, 0) AS value
    FROM days d CROSS JOIN (SELECT DISTINCT metric FROM metrics) n LEFT JOIN metrics m ON m.metric = n.metric AND m.metric_date = d.metric_date
),
compared AS (
    SELECT v.metric, v.metric_date, v.value, CASE WHEN count(b.value) = 8 THEN CAST(median(b.value) AS DECIMAL(38,9)) END AS expected
    FROM valued v LEFT JOIN valued b ON b.metric = v.metric AND date_diff('day', b.metric_date, v.metric_date) IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY v.metric, v.metric_date, v.value
)
SELECT *, coalesce(2 * value < expected OR 2 * value > 3 * expected, false) AS is_alert FROM compared
