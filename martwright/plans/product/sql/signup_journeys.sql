-- uses: attributed_events, first_sign_ups
SELECT journey, count(*) AS users, count(*) / sum(count(*)) OVER () AS user_share,
    row_number() OVER (ORDER BY count(*) DESC, journey) AS journey_rank
FROM (
    SELECT array_to_string(list(event_type ORDER BY event_at, event_id)[:5], ' > ') AS journey
    FROM attributed_events JOIN first_sign_ups USING (user_id)
    WHERE {'at': event_at, 'id': event_id} >= place GROUP BY user_id
)
GROUP BY journey
