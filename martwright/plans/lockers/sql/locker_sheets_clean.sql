WITH trimmed AS (
    SELECT city, sheet, row_no,
        regexp_replace(COLUMNS(* EXCLUDE (city, sheet, row_no)), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
    FROM locker_sheets
), blanked AS (
    SELECT city, sheet, row_no, nullif(regexp_replace(COLUMNS(* EXCLUDE (city, sheet, row_no)), '^[-–—]$', ''), '')
    FROM trimmed
), filled AS (
    SELECT * REPLACE (last_value(district IGNORE NULLS) OVER (PARTITION BY city, sheet ORDER BY row_no) AS district)
    FROM blanked
), typed AS (
    SELECT sheet, 'STAT_' || sha256(concat(district, '|', facility_name, '|', address))[:12] AS locker_stat_id,
        city, row_no, district, facility_name, address, operation_status,
        try_cast(regexp_extract(COLUMNS('_year$'), '(19|20)\d\d') AS INT),
        try_cast(regexp_extract(COLUMNS('^locker_count|^y20'), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
    FROM filled WHERE facility_name IS NOT NULL
)
SELECT * REPLACE (round_even(locker_count, 0)::BIGINT AS locker_count)
FROM typed QUALIFY row_number() OVER (PARTITION BY sheet, locker_stat_id ORDER BY city, row_no) = 1
