-- uses: ab_unit_table
WITH levels AS (
    SELECT subscription_type,
        unnest(['arm', 'user_type', 'gender', 'age', 'any_clicks_monthly', 'any_clicks_yearly']) AS factor,
        ifnull(unnest([arm, user_type, gender, if(age BETWEEN 1 AND 100, (age // 10 * 10)::VARCHAR, NULL),
            (clicks_monthly > 0)::VARCHAR, (clicks_yearly > 0)::VARCHAR]), 'unknown') AS factor_level
    FROM ab_unit_table
)
SELECT factor, factor_level, count(*) AS users, count(*) FILTER (subscription_type = 'yearly') AS subscribers,
    subscribers / users AS rate, sum(subscribers) OVER () / sum(users) OVER () AS overall_rate,
    rate / nullif(overall_rate, 0) AS lift
FROM levels GROUP BY factor, factor_level
