-- uses: classified_fetches
WITH requests AS (
    SELECT feed, subject, page_key, count(*) AS attempts,
        count(*) FILTER (http_status IS DISTINCT FROM 200) AS http_failures,
        count(*) FILTER (http_status = 200 AND NOT is_good) AS bad_payloads,
        max(fetch_id) FILTER (is_current) AS current_fetch_id,
        max(len(entries)) FILTER (is_current) AS rows_received,
        max(try_cast(payload ->> '$.lockerService.list_total_count' AS BIGINT))
            FILTER (is_current AND feed = 'locker_registry') AS declared_total
    FROM classified_fetches GROUP BY ALL
)
SELECT *, (max(declared_total) OVER subjects - sum(rows_received) OVER subjects)::BIGINT AS subject_shortfall
FROM requests WINDOW subjects AS (PARTITION BY feed, subject)
