-- uses: locker_panel_build
WITH means AS (
    SELECT district, count(DISTINCT locker_stat_id) AS balanced_facility_count,
        avg(monthly_avg_usage) FILTER (period = '2021') AS usage_2021,
        avg(monthly_avg_usage) FILTER (period = '2022') AS usage_2022,
        avg(monthly_avg_usage) FILTER (period = '2023') AS usage_2023,
        avg(monthly_avg_usage) FILTER (period = '2024') AS usage_2024,
        avg(monthly_avg_usage) FILTER (period = '2025') AS usage_2025,
        avg(monthly_avg_usage) FILTER (period = '2026_h1') AS usage_2026_h1,
        sum(monthly_avg_usage) FILTER (period = '2021') / nullif(sum(locker_count) / 6, 0) AS efficiency_2021,
        sum(monthly_avg_usage) FILTER (period = '2025') / nullif(sum(locker_count) / 6, 0) AS efficiency_2025
    FROM (FROM locker_panel_build QUALIFY count(usage_count) OVER (PARTITION BY locker_stat_id) = 6)
    WHERE district IS NOT NULL GROUP BY district
)
SELECT *, round(100 * (usage_2025 / nullif(usage_2021, 0) - 1), 9) AS long_term_change_pct,
    round(100 * (usage_2025 / nullif(usage_2024, 0) - 1), 9) AS recent_change_pct,
    CASE WHEN long_term_change_pct >= 5 THEN 'positive' WHEN long_term_change_pct <= -5 THEN 'negative'
        ELSE 'stable' END AS long_term_signal,
    CASE WHEN recent_change_pct >= 5 THEN 'positive' WHEN recent_change_pct <= -5 THEN 'negative'
        ELSE 'stable' END AS recent_signal,
    CASE WHEN balanced_facility_count >= 8 THEN 'high' WHEN balanced_facility_count >= 5 THEN 'medium'
        ELSE 'limited' END AS trend_confidence
FROM means
