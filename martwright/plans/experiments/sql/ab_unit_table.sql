WITH records AS (
    SELECT DISTINCT *, if(feed = 'inquiry' AND record_date BETWEEN '2026-01-15' AND '2026-01-28', inquiry_type, NULL)
        AS asked
    FROM trial_records
), held AS (
    FROM trial_records WHERE feed = 'subscription' AND subscription_type IN ('monthly', 'yearly')
    QUALIFY row_number() OVER (PARTITION BY user_id
        ORDER BY record_date DESC NULLS LAST, subscription_type != 'yearly', unsubscribed_date NULLS LAST) = 1
)
SELECT user_id, arm, user_type, gender, age,
    ifnull(sum(r.visits) FILTER (r.feed = 'activity'), 0)::BIGINT AS visits,
    ifnull(sum(r.clicks_monthly) FILTER (r.feed = 'activity'), 0)::BIGINT AS clicks_monthly,
    ifnull(sum(r.clicks_yearly) FILTER (r.feed = 'activity'), 0)::BIGINT AS clicks_yearly,
    ifnull(sum(r.amount) FILTER (r.feed = 'payment' AND r.payment_status = 'success'), 0) AS revenue,
    held.subscription_type, held.record_date AS subscribed_date, held.unsubscribed_date,
    count(*) FILTER (asked = 'refund') AS refund_inquiries, count(*) FILTER (asked = 'receipt') AS receipt_inquiries,
    count(*) FILTER (asked = 'service') AS service_inquiries,
    count(*) FILTER (asked = 'stop_renewal') AS stop_renewal_inquiries
FROM members LEFT JOIN records r USING (user_id) LEFT JOIN held USING (user_id)
WHERE arm IN ('A', 'B') GROUP BY ALL
