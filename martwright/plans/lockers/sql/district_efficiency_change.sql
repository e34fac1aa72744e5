-- uses: locker_panel_build
WITH by_period AS (
    SELECT district, period, count(*) AS facilities, sum(monthly_avg_usage) / nullif(sum(locker_count), 0) AS efficiency
    FROM (FROM locker_panel_build QUALIFY count(usage_count) OVER (PARTITION BY locker_stat_id) = 6)
    WHERE district IS NOT NULL GROUP BY district, period
)
SELECT district, max(facilities) AS balanced_facility_count,
    max(efficiency) FILTER (period = '2021') AS efficiency_2021,
    max(efficiency) FILTER (period = '2025') AS efficiency_2025,
    max(efficiency) FILTER (period = '2026_h1') AS efficiency_2026_h1,
    round(100 * (efficiency_2025 / nullif(efficiency_2021, 0) - 1), 9) AS efficiency_change_pct
FROM by_period GROUP BY district
