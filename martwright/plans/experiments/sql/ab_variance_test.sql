-- uses: ab_unit_table
-- Leaves out the p-value, which SQL cannot state.
WITH deviations AS (
    SELECT metric, arm, revenue, abs(revenue - median(revenue) OVER (PARTITION BY metric, arm)) AS deviation
    FROM (SELECT *, unnest(['arpu', 'arppu']) AS metric FROM ab_unit_table) WHERE metric = 'arpu' OR revenue > 0
), means AS (
    SELECT *, avg(deviation) OVER (PARTITION BY metric, arm) AS arm_mean,
        avg(deviation) OVER (PARTITION BY metric) AS grand_mean
    FROM deviations
)
SELECT metric, count(*) FILTER (arm = 'A') AS n_a, count(*) FILTER (arm = 'B') AS n_b,
    median(revenue) FILTER (arm = 'A') AS median_a, median(revenue) FILTER (arm = 'B') AS median_b,
    (count(*) - 2) * sum((arm_mean - grand_mean) ** 2) / nullif(sum((deviation - arm_mean) ** 2), 0) AS statistic
FROM means GROUP BY metric
