-- uses: classified_fetches
-- The typed entries of every good chart fetch.
WITH listed AS (
    SELECT subject AS market, try_strptime(page_key, '%Y%m%d')::DATE AS chart_date, fetch_id, is_current, is_first,
        unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM classified_fetches WHERE feed = 'daily_chart' AND is_good AND page_key SIMILAR TO '\d{8}'
), typed AS (
    SELECT *, list_transform(['rank', 'audiCnt', 'audiAcc', 'salesAmt', 'salesAcc', 'scrnCnt', 'showCnt'],
        lambda field: try_cast(regexp_extract(trim(entry ->> field), '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT)) AS number
    FROM listed
)
SELECT market, chart_date, entry ->> 'movieCd' AS movie_code, entry ->> 'movieNm' AS title,
    try_cast(regexp_extract(trim(entry ->> 'openDt'), '^\d{4}-\d\d-\d\d$') AS DATE) AS open_date,
    number[1] AS chart_rank, number[2] AS audience, number[3] AS audience_total, number[4] AS sales_amount,
    number[5] AS sales_total, number[6] AS screens, number[7] AS shows, fetch_id, is_current, is_first
FROM typed WHERE chart_date IS NOT NULL AND movie_code != ''
QUALIFY row_number() OVER (PARTITION BY fetch_id, movie_code ORDER BY entry_no) = 1
