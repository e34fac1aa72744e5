-- uses: locker_panel_build
WITH periods AS (
    SELECT period, count(*) AS balanced_facility_count, sum(usage_count) AS total_usage,
        avg(monthly_avg_usage) AS avg_monthly_usage,
        sum(monthly_avg_usage) / nullif(sum(locker_count), 0) AS usage_per_locker,
        quantile_disc(monthly_avg_usage, 0.5) AS median_monthly_usage,
        quantile_disc(monthly_avg_usage / nullif(locker_count, 0), 0.5) AS median_usage_per_locker
    FROM (FROM locker_panel_build QUALIFY count(usage_count) OVER (PARTITION BY locker_stat_id) = 6)
    GROUP BY period
)
SELECT *, 100 * (avg_monthly_usage / nullif(lag(avg_monthly_usage) OVER in_time, 0) - 1) AS usage_change_pct,
    100 * (usage_per_locker / nullif(lag(usage_per_locker) OVER in_time, 0) - 1) AS efficiency_change_pct
FROM periods WINDOW in_time AS (ORDER BY period)
