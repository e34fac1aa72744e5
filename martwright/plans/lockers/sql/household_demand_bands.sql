-- uses: household_cells, household_age_groups
WITH kept AS (
    FROM household_cells WHERE area_name != city
    QUALIFY row_number() OVER (PARTITION BY area_name, age_group ORDER BY city, row_no) = 1
), bands AS (
    SELECT area_name AS district, max(households) FILTER (age_group = '합계') AS one_person_total,
        ifnull(sum(households) FILTER (from_age < 20), 0)::BIGINT AS under_20,
        ifnull(sum(households) FILTER (from_age BETWEEN 20 AND 39), 0)::BIGINT AS age_20_39,
        ifnull(sum(households) FILTER (from_age BETWEEN 40 AND 64), 0)::BIGINT AS age_40_64,
        ifnull(sum(households) FILTER (from_age >= 65), 0)::BIGINT AS age_65_plus
    FROM kept LEFT JOIN household_age_groups USING (age_group) GROUP BY ALL
)
SELECT *, round_even(10000 * age_20_39 / nullif(one_person_total, 0), 0) / 100 AS age_20_39_share_pct,
    round_even(10000 * age_65_plus / nullif(one_person_total, 0), 0) / 100 AS age_65_plus_share_pct,
    one_person_total - under_20 - age_20_39 - age_40_64 - age_65_plus AS reconciliation_difference
FROM bands
