-- The events that say who acted and when, each once, with their properties if those are valid JSON.
SELECT DISTINCT *, CASE WHEN json_valid(props) THEN props::JSON END AS properties
FROM app_events WHERE user_id IS NOT NULL AND event_at IS NOT NULL
