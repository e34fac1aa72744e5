-- uses: shop_orders_clean
WITH marked AS (
    SELECT *, quantile_cont(amount, 0.25) OVER () AS q1, quantile_cont(amount, 0.75) OVER () AS q3,
        amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM shop_orders_clean
)
SELECT ifnull(city, 'unknown') AS city,
    CASE WHEN age < 18 THEN 'other' WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
        WHEN age < 65 THEN '60-64' ELSE 'other' END AS age_band,
    count(*) FILTER (NOT inside) AS outliers, count(*) FILTER (inside) AS order_count,
    count(DISTINCT customer_name) FILTER (inside) AS customers,
    ifnull(sum(amount) FILTER (inside), 0)::BIGINT AS total_amount, avg(amount) FILTER (inside) AS avg_amount
FROM marked GROUP BY ALL
