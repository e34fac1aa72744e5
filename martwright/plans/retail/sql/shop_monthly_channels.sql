-- uses: shop_orders_clean
WITH placed AS (FROM shop_orders_clean WHERE order_yearmonth || channel IS NOT NULL),
grid AS (SELECT DISTINCT order_yearmonth, unnest((SELECT list(DISTINCT channel) FROM placed)) AS channel FROM placed)
SELECT order_yearmonth, channel, count(order_id) AS order_count, ifnull(sum(amount), 0)::BIGINT AS total_amount,
    avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount,
    count(*) FILTER (status = 'completed' AND amount >= 1500) AS large_completed,
    count(coupon_code) FILTER (status IS DISTINCT FROM 'refunded') AS kept_with_coupon,
    order_count / sum(order_count) OVER (PARTITION BY order_yearmonth) AS order_share
FROM grid LEFT JOIN placed USING (order_yearmonth, channel) GROUP BY order_yearmonth, channel
