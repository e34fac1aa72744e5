-- uses: ab_unit_table
WITH revenues AS (
    SELECT 'arpu' AS metric, arm, revenue FROM ab_unit_table
    UNION ALL
    SELECT 'arppu', arm, revenue FROM ab_unit_table WHERE revenue > 0
), wins AS (
    SELECT metric, sum((sign(round(b.revenue, 6) - round(a.revenue, 6)) + 1) / 2) AS u_statistic
    FROM revenues a JOIN revenues b USING (metric)
    WHERE a.arm = 'A' AND b.arm = 'B'
    GROUP BY ALL
)
SELECT metric, count(*) FILTER (arm = 'A') AS n_a, count(*) FILTER (arm = 'B') AS n_b,
    avg(revenue) FILTER (arm = 'B') - avg(revenue) FILTER (arm = 'A') AS difference,
    u_statistic, 2 * u_statistic / (n_a * n_b) - 1 AS rank_biserial
FROM (VALUES ('arpu'), ('arppu')) metrics(metric) LEFT JOIN revenues USING (metric) LEFT JOIN wins USING (metric)
GROUP BY metric, u_statistic
