-- uses: shop_orders_clean
WITH monthly AS (
    SELECT customer_name, month_no, sum(if(month(order_date) = month_no, amount, 0))::BIGINT AS spend,
        avg(spend) OVER (PARTITION BY customer_name) AS mean_spend
    FROM (SELECT *, unnest(range(1, 13))::INT AS month_no FROM shop_orders_clean)
    WHERE status = 'completed' AND customer_name IS NOT NULL AND year(order_date) = 2024 GROUP BY customer_name,
    month_no
)
SELECT customer_name, list(spend ORDER BY month_no) AS monthly_spend, sum(spend)::BIGINT AS total_spend,
    list((spend >= 10000)::INT ORDER BY month_no) AS big_months, mean_spend, min(spend) AS min_spend,
    max(spend) AS max_spend, ifnull(list(spend ORDER BY month_no) FILTER (spend > mean_spend), []) AS above_mean,
    list(month_no ORDER BY month_no) FILTER (spend >= mean_spend) AS strong_months
FROM monthly GROUP BY customer_name, mean_spend HAVING max_spend >= 10000 OR total_spend >= 30000
