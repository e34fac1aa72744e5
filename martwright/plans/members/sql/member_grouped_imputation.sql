WITH filled AS (
    SELECT user_id, age, members.gender IS NULL AS lacked_gender,
        ifnull(gender, (SELECT gender FROM members WHERE gender IS NOT NULL
            GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1)) AS gender,
        ifnull(user_type, (SELECT user_type FROM members WHERE user_type IS NOT NULL
            GROUP BY user_type ORDER BY count(*) DESC, user_type LIMIT 1)) AS user_type
    FROM members
), aged AS (
    SELECT *, coalesce(age, median(nullif(age, 999)) OVER (PARTITION BY gender, user_type),
        median(nullif(age, 999)) OVER ()) AS filled_age
    FROM filled
)
SELECT user_id, gender, user_type, filled_age AS age, lacked_gender AND gender IS NOT NULL AS gender_imputed,
    aged.age IS NULL AND filled_age IS NOT NULL AS age_imputed
FROM aged
