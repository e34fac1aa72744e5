-- uses: locker_panel_build, facility_master
SELECT locker_stat_id, period, panel.district, replace(period, '_h', ' H') AS period_label,
    if(is_partial_year, 'partial_year', 'full_year') AS period_completeness, is_current, facility_analysis_status,
    panel.locker_count, usage_count, monthly_avg_usage, occupancy_rate_pct,
    usage_count / nullif(panel.locker_count, 0) AS usage_per_locker,
    monthly_avg_usage / nullif(panel.locker_count, 0) AS monthly_usage_per_locker,
    usage_count IS NOT NULL AS usable_for_monthly_comparison,
    usage_count IS NOT NULL AND NOT is_partial_year AS usable_for_annual_comparison,
    data_quality_status != 'ok' AS has_quality_issue
FROM locker_panel_build panel JOIN facility_master USING (locker_stat_id)
