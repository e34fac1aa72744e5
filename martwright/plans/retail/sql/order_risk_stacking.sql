-- uses: shop_orders_clean
WITH dated AS (
    SELECT *, status IN ('cancelled', 'refunded') AS is_lost FROM shop_orders_clean
    WHERE status IS NOT NULL AND order_date IS NOT NULL
), risky AS (
    SELECT *, if(channel = 'online', 1, 0) + if(amount >= 1500, 1, 0) + if(coupon_code IS NULL, 1, 0) + if(EXISTS (
        FROM dated earlier WHERE earlier.customer_name = dated.customer_name AND earlier.is_lost
            AND earlier.order_date < dated.order_date), 1, 0) AS risk_count
    FROM dated
)
SELECT order_yearmonth, risk_count, risk_count >= 3 AS is_high_risk, count(*) AS order_count,
    count(*) FILTER (is_lost) AS lost_count, sum(amount)::BIGINT AS total_amount,
    ifnull(sum(amount) FILTER (is_lost), 0)::BIGINT AS lost_amount,
    total_amount * sum(lost_count) OVER level / sum(order_count) OVER level AS expected_loss
FROM risky GROUP BY order_yearmonth, risk_count WINDOW level AS (PARTITION BY risk_count)
