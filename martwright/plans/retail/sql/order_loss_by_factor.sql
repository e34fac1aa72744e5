-- uses: shop_orders_clean
WITH levels AS (
    SELECT status IN ('cancelled', 'refunded') AS is_lost,
        unnest(['channel', 'city', 'coupon', 'age', 'amount', 'weekday']) AS factor,
        ifnull(unnest([channel, city, if(coupon_code IS NULL, 'no', 'yes'), ['to_40', 'over_40'][1 + (age > 40)::INT],
            ['small', 'large'][1 + (amount >= 1500)::INT], order_dayofweek::VARCHAR]), 'unknown') AS factor_level
    FROM shop_orders_clean WHERE status IS NOT NULL
)
SELECT factor, factor_level, count(*) AS order_count, count(*) FILTER (is_lost) AS lost_count,
    lost_count / order_count AS loss_rate, sum(lost_count) OVER () / sum(order_count) OVER () AS overall_rate,
    loss_rate / nullif(overall_rate, 0) AS lift
FROM levels GROUP BY factor, factor_level
