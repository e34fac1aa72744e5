-- uses: classified_fetches
WITH listed AS (
    SELECT feed, subject AS city, unnest(entries) AS entry FROM classified_fetches WHERE is_current
), tidied AS (
    SELECT feed, city, list_transform(
        ['ADDRDETAIL', 'ANSIMINM', 'ANSIMIADDR', 'WGSXPT', 'WGSYPT', 'name', 'district', 'address'],
        lambda field: nullif(trim(regexp_replace(entry ->> field, '[\s\v\x85\p{Z}]+', ' ', 'g')), '')) AS cell
    FROM listed WHERE feed IN ('locker_registry', 'locker_fixes')
), fixes AS (
    SELECT city, cell[6] AS name, min(cell[7]) AS fixed_district, min(cell[8]) AS fixed_address
    FROM tidied WHERE feed = 'locker_fixes' GROUP BY ALL
), patched AS (
    SELECT tidied.city, coalesce(cell[1], fixed_district) AS district, cell[2] AS locker_name,
        coalesce(cell[3], fixed_address) AS address,
        try_cast(cell[4] AS DOUBLE) AS latitude, try_cast(cell[5] AS DOUBLE) AS longitude,
        if(cell[1] IS NULL, 'official_reference', 'api') AS district_source,
        if(cell[3] IS NULL, 'official_reference', 'api') AS address_source
    FROM tidied LEFT JOIN fixes ON fixes.city = tidied.city AND name = cell[2]
    WHERE feed = 'locker_registry'
)
SELECT 'LKR_' || sha256(printf('%s|%.7f|%.7f', locker_name, latitude, longitude))[:12] AS locker_id,
    city, district, locker_name, address,
    CASE WHEN starts_with(address, city) THEN address WHEN starts_with(address, district) THEN city || ' ' || address
        ELSE concat_ws(' ', city, district, address) END AS full_address,
    latitude, longitude, district_source, address_source,
    if(district_source = 'api' AND address_source = 'api', 'original', 'corrected') AS quality_status
FROM patched
WHERE locker_name || district || address IS NOT NULL AND latitude BETWEEN 37 AND 38 AND longitude BETWEEN 126 AND 128
QUALIFY row_number() OVER (PARTITION BY locker_id ORDER BY district, address, city, district_source, address_source) = 1
