-- uses: card_cells
SELECT feature, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.99) AS p99,
    max(value) AS max_value, CASE WHEN value_count >= 3 THEN if(min_value = max_value, 0, skewness(value)) END AS skew,
    count(*) FILTER (value = 0) / count(*) AS zero_rate, 1 - value_count / count(*) AS missing_rate
FROM card_cells GROUP BY feature
