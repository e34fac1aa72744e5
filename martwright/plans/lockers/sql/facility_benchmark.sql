-- uses: locker_panel_build
WITH standing AS (
    SELECT *, monthly_avg_usage / nullif(locker_count, 0) AS efficiency,
        if(locker_count < median(locker_count) OVER (), 'small', 'large') AS size
    FROM locker_panel_build WHERE period = '2026_h1' AND removed_year IS NULL
)
SELECT locker_stat_id, district, efficiency,
    100 * locker_count / nullif(median(locker_count) OVER (), 0) AS locker_count_index,
    100 * monthly_avg_usage / nullif(median(monthly_avg_usage) OVER (), 0) AS usage_index,
    100 * efficiency / nullif(median(efficiency) OVER (), 0) AS efficiency_index,
    CASE WHEN efficiency IS NULL THEN 'check_data'
        WHEN round(efficiency, 9) >= round(quantile_cont(efficiency, 0.75) OVER (), 9) THEN size || '_high'
        WHEN round(efficiency, 9) <= round(quantile_cont(efficiency, 0.25) OVER (), 9) THEN size || '_low'
        ELSE 'middle' END AS profile_type,
    CASE WHEN usage_count IS NULL THEN 'no_usage' WHEN occupancy_rate_pct IS NULL THEN 'no_occupancy'
        ELSE 'observed' END AS data_status
FROM standing
