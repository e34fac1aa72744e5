WITH records AS (
    SELECT DISTINCT trial_records.*, arm FROM trial_records JOIN members USING (user_id)
    WHERE arm IN ('A', 'B') AND record_date IS NOT NULL
), active AS (
    SELECT record_date, arm, count(DISTINCT user_id) AS active_users, ifnull(sum(visits), 0)::BIGINT AS visits,
        ifnull(sum(clicks_yearly), 0) AS yearly_clicks, ifnull(sum(clicks_monthly), 0) AS monthly_clicks
    FROM records WHERE feed = 'activity' GROUP BY ALL
), subscribed AS (
    SELECT record_date, arm, count(DISTINCT user_id) AS any_plan,
        count(DISTINCT user_id) FILTER (subscription_type = 'yearly') AS yearly,
        count(DISTINCT user_id) FILTER (subscription_type = 'monthly') AS monthly
    FROM records WHERE feed = 'subscription' GROUP BY ALL
)
SELECT record_date, arm, active_users, visits, (yearly_clicks + monthly_clicks) / nullif(visits, 0) AS click_rate,
    yearly_clicks / nullif(visits, 0) AS yearly_click_rate, monthly_clicks / nullif(visits, 0) AS monthly_click_rate,
    ifnull(any_plan, 0) / active_users AS conversion_rate, ifnull(yearly, 0) / active_users AS yearly_conversion_rate,
    ifnull(monthly, 0) / active_users AS monthly_conversion_rate
FROM active LEFT JOIN subscribed USING (record_date, arm)
