-- uses: household_demand_bands, facility_master, facility_period_metrics
SELECT demand.district, one_person_total, count(facility_entity_id) AS current_facility_count,
    count(*) FILTER (master.facility_analysis_status = 'current_status_conflict') AS status_conflict_count,
    ifnull(sum(master.locker_count), 0)::BIGINT AS known_locker_count,
    ifnull(sum(monthly_avg_usage), 0) AS monthly_usage,
    one_person_total / nullif(current_facility_count, 0) AS pressure,
    monthly_usage / nullif(sum(master.locker_count) FILTER (usage_count IS NOT NULL), 0) AS utilization,
    10000 * current_facility_count / nullif(one_person_total, 0) AS facilities_per_10k,
    10000 * known_locker_count / nullif(one_person_total, 0) AS slots_per_10k,
    10000 * monthly_usage / nullif(one_person_total, 0) AS usage_per_10k,
    100 * count(usage_count) / nullif(current_facility_count, 0) AS usage_coverage_pct,
    100 * count(occupancy_rate_pct) / nullif(current_facility_count, 0) AS occupancy_coverage_pct,
    100 * count(master.locker_count) / nullif(current_facility_count, 0) AS locker_count_coverage_pct
FROM household_demand_bands demand
LEFT JOIN facility_master master ON master.district = demand.district AND master.is_current
LEFT JOIN facility_period_metrics latest ON latest.locker_stat_id = master.locker_stat_id AND period = '2026_h1'
GROUP BY demand.district, one_person_total
