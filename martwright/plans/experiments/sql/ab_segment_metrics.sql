-- uses: ab_unit_table
WITH memberships(user_id, dimension, segment) AS (
    SELECT user_id, 'gender', gender FROM members
    UNION SELECT user_id, 'age', CASE WHEN age < 20 THEN '10s' WHEN age < 60 THEN (age // 10) || '0s' ELSE '60s+' END
        FROM members WHERE age BETWEEN 1 AND 100
    UNION SELECT user_id, 'device', device FROM trial_records WHERE feed = 'activity'
)
SELECT dimension, segment, arm, count(*) AS users, count(subscription_type) AS subscribers, avg(revenue) AS arpu,
    subscribers / users AS conversion_rate, count(*) FILTER (subscription_type = 'yearly') / users
        AS yearly_conversion_rate,
    count(subscription_type) FILTER (refund_inquiries > 0) / nullif(subscribers, 0) AS refund_inquiry_rate
FROM ab_unit_table JOIN memberships USING (user_id) WHERE segment IS NOT NULL GROUP BY dimension, segment, arm
