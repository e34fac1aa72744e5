-- uses: district_demand_supply, household_demand_bands, district_trend
-- Leaves out the p-values, which SQL cannot state.
WITH factors AS (
    SELECT round(utilization, 9) AS y, usage_coverage_pct,
        unnest(['one_person_total', 'pressure', 'facilities_per_10k', 'usage_per_10k', 'age_20_39',
            'age_20_39_share_pct', 'long_term_change_pct']) AS variable,
        round(unnest([supply.one_person_total, pressure, facilities_per_10k, usage_per_10k, age_20_39,
            age_20_39_share_pct, long_term_change_pct]), 9) AS x
    FROM district_demand_supply supply JOIN household_demand_bands USING (district)
    LEFT JOIN district_trend USING (district)
), ranked AS (
    SELECT variable, scope, rank() OVER by_x + count(*) OVER by_x AS x, rank() OVER by_y + count(*) OVER by_y AS y
    FROM (SELECT *, unnest(['all', 'reliable']) AS scope FROM factors)
    WHERE x + y IS NOT NULL AND (scope = 'all' OR usage_coverage_pct >= 80)
    WINDOW by_x AS (PARTITION BY variable, scope ORDER BY x), by_y AS (PARTITION BY variable, scope ORDER BY y)
), found AS (
    SELECT variable, count(*) FILTER (scope = 'all') AS n_all,
        if(n_all >= 3, nullif(corr(x, y) FILTER (scope = 'all'), 'nan'::DOUBLE), NULL) AS rho_all,
        count(*) FILTER (scope = 'reliable') AS n_reliable,
        if(n_reliable >= 3, nullif(corr(x, y) FILTER (scope = 'reliable'), 'nan'::DOUBLE), NULL) AS rho_reliable
    FROM (SELECT DISTINCT variable FROM factors) LEFT JOIN ranked USING (variable) GROUP BY variable
)
SELECT *, rho_reliable - rho_all AS rho_difference,
    (row_number() OVER (ORDER BY round(abs(rho_all), 12) DESC NULLS LAST, variable))::INT AS strength_rank
FROM found
