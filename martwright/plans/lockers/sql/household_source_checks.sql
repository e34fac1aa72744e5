-- uses: household_cells, household_age_groups
WITH kept AS (
    SELECT *, count(*) OVER pair AS copies FROM household_cells
    WINDOW pair AS (PARTITION BY area_name, age_group)
    QUALIFY row_number() OVER (pair ORDER BY city, row_no) = 1
), totals AS (
    SELECT 'age_total' AS issue, area_name, age_group, households - (
        SELECT ifnull(sum(households), 0) FROM kept part JOIN household_age_groups USING (age_group)
        WHERE part.area_name = whole.area_name AND from_age IS NOT NULL) AS amount
    FROM kept whole WHERE age_group = '합계'
    UNION ALL
    SELECT 'city_total', area_name, age_group, households - (
        SELECT ifnull(sum(households), 0) FROM kept part
        WHERE part.city = whole.city AND part.area_name != part.city AND part.age_group = '합계')
    FROM kept whole WHERE age_group = '합계' AND area_name = city
)
SELECT issue, area_name, age_group, amount::BIGINT AS amount FROM totals WHERE amount != 0
UNION ALL SELECT 'duplicate', area_name, age_group, copies FROM kept WHERE copies > 1
UNION ALL SELECT 'missing_value', area_name, age_group, NULL FROM kept WHERE households IS NULL
UNION ALL SELECT 'unexpected_group', area_name, age_group, NULL FROM kept
ANTI JOIN household_age_groups USING (age_group)
UNION ALL SELECT 'missing_group', *, NULL FROM (
    SELECT area_name, unnest((SELECT list(age_group) FROM household_age_groups)) FROM kept
    EXCEPT SELECT area_name, age_group FROM kept)
