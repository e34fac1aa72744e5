-- uses: chart_entries
WITH compared AS (
    SELECT is_first, is_current, market, chart_date, movie_code, chart_rank, audience, sales_amount, shows
    FROM chart_entries
), first_build AS (SELECT * EXCLUDE (is_first, is_current) FROM compared WHERE is_first),
current_build AS (SELECT * EXCLUDE (is_first, is_current) FROM compared WHERE is_current)
SELECT 'first' AS side, * FROM (FROM first_build EXCEPT FROM current_build)
UNION ALL SELECT 'current', * FROM (FROM current_build EXCEPT FROM first_build)
