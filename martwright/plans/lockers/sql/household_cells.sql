-- The household rows that name an area and an age group, with uniform labels and typed counts.
WITH trimmed AS (
    SELECT city, row_no,
        regexp_replace(COLUMNS(* EXCLUDE (city, row_no)), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
    FROM household_rows
)
SELECT city, row_no, area_name, regexp_replace(translate(age_group, '∼～', '~~'), '^80~84$', '80~84세') AS age_group,
    try_cast(regexp_extract(replace(households, ',', ''), '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS households
FROM trimmed
WHERE area_name NOT IN ('', '행정구역별(시군구)') AND age_group NOT IN ('', '연령별') AND households IS DISTINCT FROM '1인가구'
