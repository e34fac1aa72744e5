WITH typed AS (
    SELECT order_id, email, age, status, coupon_code,
        lower(regexp_replace(COLUMNS('customer_name|city|channel'), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')),
        try_cast(regexp_extract(regexp_replace(amount, '[,$\s\p{Z}]', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
            AS amount,
        try_strptime(signup_date, '%Y/%m/%d')::DATE AS signup_date,
        try_strptime(order_date, '%Y-%m-%d')::DATE AS order_date
    FROM (SELECT DISTINCT * FROM shop_orders)
), named AS (SELECT * REPLACE (upper(customer_name[1]) || customer_name[2:] AS customer_name) FROM typed)
SELECT order_id, customer_name, split(customer_name, ' ')[1] AS first_name, split(customer_name, ' ')[2] AS last_name,
    ifnull(email, 'unknown@example.com') AS email, if(email IS NULL, 'N/A', split(email, '@')[2]) AS email_domain,
    ifnull(length(split(email, '@')[1]), 0)::INT AS email_id_len, ifnull(age, median(age) OVER ()) AS age,
    city, channel, status, coupon_code, trunc(ifnull(amount, median(amount) OVER ()))::BIGINT AS amount,
    signup_date, order_date, year(signup_date)::INT AS signup_year, month(signup_date)::INT AS signup_month,
    strftime(order_date, '%Y%m') AS order_yearmonth, (isodow(order_date) - 1)::INT AS order_dayofweek
FROM named
