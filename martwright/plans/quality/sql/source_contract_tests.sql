WITH tests(test_name, table_name, rows_checked, failures) AS (
    SELECT 'member_id_unique', 'members', count(*), count(*) - count(DISTINCT [user_id]) FROM members
    UNION ALL SELECT 'member_gender_not_null', 'members', count(*), count(*) - count(gender) FROM members
    UNION ALL SELECT 'member_arm_accepted', 'members', count(*), count(*) FILTER (arm NOT IN ('A', 'B')) FROM members
    UNION ALL SELECT 'member_age_range', 'members', count(*), count(*) FILTER (age NOT BETWEEN 1 AND 100) FROM members
    UNION ALL SELECT 'trial_row_unique', 'trial_records', count(*),
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trial_records)) FROM trial_records
    UNION ALL SELECT 'trial_date_not_null', 'trial_records', count(*), count(*) - count(record_date) FROM trial_records
    UNION ALL SELECT 'vehicle_grain_unique', 'vehicle_months', count(*),
        count(*) - count(DISTINCT (region_name, model_name, sale_year, sale_month)) FROM vehicle_months
    UNION ALL SELECT 'vehicle_units_not_null', 'vehicle_months', count(*), count(*) - count(units_sold)
    FROM vehicle_months
    UNION ALL SELECT 'vehicle_revenue_derived', 'vehicle_months', count(*),
        count(*) FILTER (abs(revenue_eur - units_sold * avg_price_eur) > 0.005) FROM vehicle_months
    UNION ALL SELECT 'card_purchases_derived', 'card_holders', count(*),
        count(*) FILTER (abs(purchases - (oneoff_purchases + installments_purchases)) > 0.005) FROM card_holders
)
SELECT *, failures = 0 AS passed FROM tests
