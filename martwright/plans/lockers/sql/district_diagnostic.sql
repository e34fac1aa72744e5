-- uses: district_demand_supply
WITH eligible AS (
    SELECT district, pressure, utilization,
        percent_rank() OVER (ORDER BY round(pressure, 9)) AS pressure_percentile,
        percent_rank() OVER (ORDER BY round(utilization, 9)) AS utilization_percentile
    FROM district_demand_supply WHERE usage_coverage_pct >= 80 AND pressure + utilization IS NOT NULL
), placed AS (
    SELECT supply.*, pressure_percentile, utilization_percentile,
        (SELECT quantile_disc(pressure, 0.5) FROM eligible) AS pressure_median,
        (SELECT quantile_disc(utilization, 0.5) FROM eligible) AS utilization_median
    FROM district_demand_supply supply LEFT JOIN eligible USING (district)
)
SELECT district, pressure_median, utilization_median,
    CASE WHEN pressure_percentile IS NULL THEN 'DATA_CHECK'
        WHEN round(utilization, 9) >= round(utilization_median, 9)
            THEN if(round(pressure, 9) >= round(pressure_median, 9), 'EXPANSION_CANDIDATE', 'HIGH_UTILIZATION')
        ELSE if(round(pressure, 9) >= round(pressure_median, 9), 'LOCATION_REVIEW', 'LOW_UTILIZATION')
    END AS diagnostic_group_code,
    pressure_percentile, utilization_percentile,
    CASE WHEN usage_coverage_pct >= 90 AND locker_count_coverage_pct >= 90 THEN 'high'
        WHEN usage_coverage_pct >= 80 AND locker_count_coverage_pct >= 80 THEN 'medium'
            ELSE 'low' END AS data_confidence,
    ifnull(usage_coverage_pct < 80 OR locker_count_coverage_pct < 80 OR status_conflict_count > 0, false)
        AS has_data_caution
FROM placed
