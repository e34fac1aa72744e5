WITH dated AS (
    SELECT *, make_date(sale_year, sale_month, 1) AS month_start, unnest(['total', 'region', 'model']) AS series_level,
        unnest(['all', region_name, model_name]) AS series_name
    FROM vehicle_months WHERE sale_month BETWEEN 1 AND 12
), spine AS (
    SELECT *, unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM dated))::DATE
        AS month_start
    FROM (SELECT DISTINCT series_level, series_name FROM dated)
), sums AS (
    SELECT series_level, series_name, month_start, sum(units_sold)::BIGINT AS units, sum(revenue_eur) AS revenue,
        revenue / nullif(units, 0) AS avg_price,
        sum(bev_share * units_sold) / nullif(sum(units_sold + 0 * bev_share), 0) AS bev_share,
        sum(premium_share * units_sold) / nullif(sum(units_sold + 0 * premium_share), 0) AS premium_share,
        sum(gdp_growth * units_sold) / nullif(sum(units_sold + 0 * gdp_growth), 0) AS gdp_growth,
        sum(fuel_price_index * units_sold) / nullif(sum(units_sold + 0 * fuel_price_index), 0) AS fuel_price_index
    FROM spine LEFT JOIN dated USING (series_level, series_name, month_start) GROUP BY series_level, series_name,
        month_start
)
SELECT *, 100 * (units / nullif(lag(units) OVER in_time, 0) - 1) AS mom_pct,
    100 * (units / nullif(lag(units, 12) OVER in_time, 0) - 1) AS yoy_pct,
    if(count(units) OVER last_three = 3, avg(units) OVER last_three, NULL) AS moving_avg_3,
    CASE date_diff('month', month_start, max(month_start) OVER ()) // 12 WHEN 0 THEN 'test' WHEN 1 THEN 'validation'
        ELSE 'train' END AS split_name
FROM sums
WINDOW in_time AS (PARTITION BY series_level, series_name ORDER BY month_start),
    last_three AS (PARTITION BY series_level, series_name ORDER BY month_start ROWS 2 PRECEDING)
