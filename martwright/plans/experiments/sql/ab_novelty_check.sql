-- uses: ab_daily_rates
SELECT if(record_date <= DATE '2026-01-21', 1, 2) AS week_no, metric, avg(rate) FILTER (arm = 'A') AS value_a,
    avg(rate) FILTER (arm = 'B') AS value_b, value_b - value_a AS difference
FROM ab_daily_rates UNPIVOT INCLUDE NULLS (
    rate FOR metric IN (click_rate, conversion_rate, yearly_conversion_rate, monthly_conversion_rate))
GROUP BY week_no, metric
