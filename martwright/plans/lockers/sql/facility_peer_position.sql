-- uses: facility_period_metrics
WITH ranked AS (
    SELECT *, count(*) OVER peers AS peer_count, median(efficiency) OVER peers AS district_median,
        rank() OVER (peers ORDER BY efficiency DESC) AS rank_in_district,
        (rank() OVER rising + count(*) OVER rising) / 2 / count(*) OVER peers AS percentile_in_district
    FROM (
        SELECT locker_stat_id, district, round(monthly_usage_per_locker, 9) AS efficiency
        FROM facility_period_metrics WHERE period = '2026_h1' AND is_current AND efficiency IS NOT NULL)
    WINDOW peers AS (PARTITION BY district), rising AS (PARTITION BY district ORDER BY efficiency)
)
SELECT *, 100 * (efficiency / nullif(district_median, 0) - 1) AS vs_median_pct,
    CASE WHEN percentile_in_district <= 0.25 THEN 'low' WHEN percentile_in_district <= 0.75 THEN 'middle'
        ELSE 'high' END AS relative_status
FROM ranked
