-- The expected age labels with the lowest age that each covers.
SELECT '합계' AS age_group, NULL::BIGINT AS from_age
UNION ALL SELECT '20세미만', 0
UNION ALL SELECT printf('%d~%d세', age, age + 4), age FROM range(20, 85, 5) ages(age)
UNION ALL SELECT '85세이상', 85
