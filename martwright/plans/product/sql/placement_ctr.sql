SELECT attribute,
    ifnull(json_extract_string(CASE WHEN json_valid(props) THEN props END, attribute), 'unknown') AS attribute_value,
    count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS click_count,
    click_count / nullif(impressions, 0) AS ctr
FROM (
    SELECT DISTINCT event_id, event_type, props, unnest(['area', 'index', 'badge', 'discount_pct']) AS attribute
    FROM app_events WHERE event_type IN ('impression', 'click')
)
GROUP BY attribute, attribute_value
