-- Every fetch with the list that it holds, whether it is good, and its place among its request's good fetches.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS payload,
        CASE feed WHEN 'locker_registry' THEN '$.lockerService.row' WHEN 'locker_fixes' THEN '$.fixes'
            WHEN 'daily_chart' THEN '$.boxOfficeResult.dailyBoxOfficeList' WHEN 'lexicon' THEN '$.entries' END AS path
    FROM web_fetches
), marked AS (
    SELECT *, CASE WHEN json_type(payload, path) = 'ARRAY' THEN json_extract(payload, path)::JSON[] END AS entries,
        coalesce(http_status = 200 AND body IS NOT NULL AND (path IS NULL OR entries IS NOT NULL), false) AS is_good
    FROM parsed
)
SELECT *,
    is_good AND row_number() OVER (request ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_current,
    is_good AND row_number() OVER (request ORDER BY fetched_at, fetch_id) = 1 AS is_first
FROM marked
WINDOW request AS (PARTITION BY feed, subject, page_key, is_good)
