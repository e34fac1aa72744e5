-- uses: shop_orders_clean
WITH monthly AS (
    SELECT customer_name, month_no, floor(ifnull(sum(amount) FILTER (month(order_date) = month_no), 0) / 100)::BIGINT
        AS points, if(points >= 90, least(points + 5, 100), greatest(points, 60)) AS adjusted
    FROM (SELECT *, unnest(range(1, 13)) AS month_no FROM shop_orders_clean)
    WHERE status = 'completed' AND customer_name IS NOT NULL AND year(order_date) = 2024
    GROUP BY customer_name, month_no
)
SELECT customer_name, list(points ORDER BY month_no) AS raw_points, list(adjusted ORDER BY month_no) AS adjusted_points,
    sum(adjusted)::BIGINT AS total_points
FROM monthly GROUP BY customer_name
