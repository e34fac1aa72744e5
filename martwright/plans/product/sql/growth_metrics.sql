-- uses: attributed_events, first_sign_ups
WITH actions AS (
    SELECT user_id, event_type, event_at, properties, signed_up_at,
        if(event_at >= signed_up_at, user_id, NULL) AS member,
        ifnull(first_value(e.channel) OVER (PARTITION BY user_id ORDER BY event_at, event_id), 'unknown') AS channel
    FROM attributed_events e LEFT JOIN first_sign_ups USING (user_id)
)
SELECT channel, count(DISTINCT user_id) AS visitors, count(DISTINCT member) AS signups,
    signups / visitors AS signup_rate,
    ifnull(sum(try_cast(properties ->> 'cost' AS DOUBLE)) FILTER (event_type = 'landing'), 0) / nullif(signups, 0)
        AS acquisition_cost,
    count(DISTINCT member) FILTER (event_type = 'play' AND event_at <= signed_up_at + INTERVAL 24 HOURS)
        / nullif(signups, 0) AS activation_rate,
    count(DISTINCT member) FILTER (event_at::DATE - signed_up_at::DATE BETWEEN 1 AND 7) / nullif(signups, 0)
        AS return_rate,
    count(DISTINCT member) FILTER (event_type = 'purchase') / nullif(signups, 0) AS paid_rate,
    count(DISTINCT member) FILTER (event_type = 'invite') / nullif(signups, 0) AS referral_rate,
    ifnull(sum(try_cast(properties ->> 'amount' AS DOUBLE)) FILTER (event_type = 'purchase' AND member IS NOT NULL), 0)
        / nullif(count(DISTINCT member) FILTER (event_type = 'purchase'), 0) AS revenue_per_payer
FROM actions GROUP BY channel
