-- uses: ab_unit_table
-- Leaves out the p-value and the verdict, which SQL cannot state.
WITH units AS (SELECT *, (subscription_type IS NOT NULL)::INT AS subscriber FROM ab_unit_table),
observations(metric, arm, hits, trials) AS (
    SELECT 'arpu', arm, revenue, 1 FROM units
    UNION ALL SELECT 'arppu', arm, if(revenue > 0, revenue, NULL), (revenue > 0)::INT FROM units
    UNION ALL SELECT 'conversion', arm, subscriber, 1 FROM units
    UNION ALL SELECT 'yearly_conversion', arm, if(subscription_type = 'yearly', 1, 0), 1 FROM units
    UNION ALL SELECT 'monthly_conversion', arm, if(subscription_type = 'monthly', 1, 0), 1 FROM units
    UNION ALL SELECT 'click_rate', arm, clicks_monthly + clicks_yearly, visits FROM units
    UNION ALL SELECT 'yearly_click_rate', arm, clicks_yearly, visits FROM units
    UNION ALL SELECT 'monthly_click_rate', arm, clicks_monthly, visits FROM units
    UNION ALL SELECT 'cancellation', arm, (unsubscribed_date IS NOT NULL)::INT, subscriber FROM units
    UNION ALL SELECT 'refund_inquiry', arm, subscriber * (refund_inquiries > 0)::INT, subscriber FROM units
), arms AS (
    SELECT metric, arm, sum(trials)::BIGINT AS n, sum(hits) AS total, total / nullif(n, 0) AS value,
        var_samp(hits) / n AS noise
    FROM observations GROUP BY metric, arm
), compared AS (
    SELECT metric, a, b, if(metric IN ('arpu', 'arppu'), 'welch', 'z') AS test_name,
        (a.total + b.total) / (a.n + b.n) AS pooled,
        if(test_name = 'z', pooled * (1 - pooled) * (1 / a.n + 1 / b.n), a.noise + b.noise) AS variance
    FROM arms a JOIN arms b USING (metric) WHERE a.arm = 'A' AND b.arm = 'B'
)
SELECT metric, a.n AS n_a, b.n AS n_b, a.value AS value_a, b.value AS value_b, b.value - a.value AS difference,
    test_name,
    CASE WHEN variance > 0 THEN (a.value - b.value) / sqrt(variance) END AS statistic,
    CASE WHEN variance > 0 AND test_name = 'welch'
        THEN variance ** 2 / (a.noise ** 2 / (a.n - 1) + b.noise ** 2 / (b.n - 1)) END AS degrees_of_freedom
FROM compared
