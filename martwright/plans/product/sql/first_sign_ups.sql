-- uses: attributed_events
-- Each user's first sign-up event.
SELECT user_id, event_at AS signed_up_at, {'at': event_at, 'id': event_id} AS place, channel, platform
FROM attributed_events WHERE event_type = 'sign_up'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_at, event_id) = 1
