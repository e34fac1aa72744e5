-- uses: locker_sheets_clean
WITH cells AS (
    SELECT o.*, o.installed_year IS NOT DISTINCT FROM u.installed_year AS agreed,
        unnest(['2021', '2022', '2023', '2024', '2025', '2026_h1']) AS period,
        unnest([o.y2021, o.y2022, o.y2023, o.y2024, o.y2025, o.y2026_h1]) AS occupancy,
        unnest([u.y2021, u.y2022, u.y2023, u.y2024, u.y2025, u.y2026_h1]) AS usage_count
    FROM locker_sheets_clean o
    LEFT JOIN locker_sheets_clean u ON u.locker_stat_id = o.locker_stat_id AND u.sheet = 'usage'
    WHERE o.sheet = 'occupancy'
)
SELECT locker_stat_id, period, district, facility_name, address, operation_status,
    if(agreed, installed_year, NULL) AS installed_year, removed_year, locker_count,
    if(period = '2026_h1', '2026-06-30', period || '-12-31')::DATE AS period_end,
    if(period = '2026_h1', 6, 12) AS months_observed, period = '2026_h1' AS is_partial_year,
    100 * occupancy AS occupancy_rate_pct, usage_count, usage_count / months_observed AS monthly_avg_usage,
    if(agreed, 'ok', 'source_conflict') AS data_quality_status
FROM cells
