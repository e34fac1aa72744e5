-- uses: locker_registry_ingest, locker_panel_build
WITH registry AS (
    SELECT *, nullif(regexp_replace(lower(address), '[^가-힣a-z0-9]', '', 'g'), '') AS address_key,
        row_number() OVER (PARTITION BY district, address_key ORDER BY locker_id) AS turn
    FROM locker_registry_ingest
), history AS (
    SELECT *, nullif(regexp_replace(lower(address), '[^가-힣a-z0-9]', '', 'g'), '') AS address_key,
        row_number() OVER (PARTITION BY district, address_key ORDER BY locker_stat_id) AS turn
    FROM (
        SELECT locker_stat_id, district, facility_name, address, operation_status, locker_count,
            count(usage_count) AS usage_period_count
        FROM locker_panel_build GROUP BY ALL)
)
SELECT coalesce(locker_stat_id, locker_id) AS facility_entity_id, locker_id, locker_stat_id, district,
    coalesce(locker_name, facility_name) AS facility_name, coalesce(registry.address, history.address) AS address,
    locker_count, usage_period_count, locker_id IS NOT NULL AS is_current,
    CASE WHEN locker_id IS NULL THEN 'metrics_only' WHEN locker_stat_id IS NULL THEN 'location_only'
        ELSE 'matched' END AS source_match_status,
    CASE WHEN locker_stat_id IS NULL THEN 'current_location_only'
        WHEN operation_status = '운영' THEN if(is_current, 'current_matched_operating', 'metrics_operating_not_current')
        WHEN operation_status = '철거' THEN if(is_current, 'current_status_conflict', 'historical_removed')
        ELSE 'other' END AS facility_analysis_status
FROM registry FULL JOIN history USING (district, address_key, turn)
