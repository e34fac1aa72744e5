-- uses: shop_orders_clean
WITH marked AS (
    SELECT *, quantile_cont(amount, 0.25) OVER box AS q1, quantile_cont(amount, 0.75) OVER box AS q3,
        amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM (SELECT ifnull(city, 'unknown') AS city, ifnull(channel, 'unknown') AS channel, amount FROM shop_orders_clean)
    WINDOW box AS (PARTITION BY city, channel)
)
SELECT city, channel, count(*) AS order_count, q1, median(amount) AS median_amount, q3,
    min(amount) FILTER (inside) AS lower_whisker, max(amount) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outlier_count
FROM marked GROUP BY ALL
