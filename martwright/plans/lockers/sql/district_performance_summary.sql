-- uses: facility_peer_position, district_final_action
WITH summary AS (
    SELECT district, count(*) AS facility_count, count(*) FILTER (relative_status = 'high') AS high_count,
        count(*) FILTER (relative_status = 'middle') AS middle_count,
        count(*) FILTER (relative_status = 'low') AS low_count,
        100 * high_count / facility_count AS high_share_pct, 100 * low_count / facility_count AS low_share_pct,
        avg(efficiency) AS mean_efficiency, median(efficiency) AS median_efficiency,
        max(efficiency) - min(efficiency) AS max_min_gap,
        round_even(100 * (stddev_samp(efficiency) / nullif(mean_efficiency, 0)), 0) / 100 AS cv,
        first(locker_stat_id ORDER BY efficiency DESC, locker_stat_id) AS top_facility_id,
        first(locker_stat_id ORDER BY efficiency, locker_stat_id) AS bottom_facility_id
    FROM facility_peer_position GROUP BY district
)
SELECT summary.*,
    CASE WHEN facility_count < 5 THEN 'few' WHEN cv >= 0.5 THEN 'high' WHEN cv >= 0.3 THEN 'medium'
        ELSE 'low' END AS dispersion_type,
    CASE WHEN facility_count < 5 THEN 'check_individually' WHEN cv >= 0.5 THEN 'treat_separately'
        WHEN cv < 0.3 AND round_even(100 * mean_efficiency, 0) < 900 THEN 'broad_underuse'
            ELSE 'monitor' END AS implication,
    final_action_code
FROM summary LEFT JOIN district_final_action USING (district)
