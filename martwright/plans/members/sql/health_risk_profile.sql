-- uses: health_checkups_clean
WITH people AS (
    SELECT *, 10000 * weight_kg / (height_cm * height_cm) AS bmi,
        CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 23 THEN 'normal' WHEN bmi < 25 THEN 'overweight'
            WHEN bmi >= 25 THEN 'obese' END AS bmi_class,
        ifnull(gender, 'unknown') || '|' || ifnull(age_band::VARCHAR, 'unknown') AS gender_age
    FROM health_checkups_clean
), levels AS (
    SELECT *, unnest(['all', 'bmi_class', 'gender', 'age_band', 'smoking', 'drinking', 'gender_age']) AS factor,
        unnest(['all', bmi_class, gender, age_band::VARCHAR, smoking, drinking, gender_age]) AS level
    FROM people
)
SELECT factor, ifnull(level, 'unknown') AS factor_level, count(*) AS people, avg(bmi) AS mean_bmi,
    avg(systolic) AS mean_systolic, avg(diastolic) AS mean_diastolic, avg(glucose) AS mean_glucose,
    avg((systolic >= 140 OR diastolic >= 90)::INT) FILTER (systolic + diastolic IS NOT NULL) AS hypertension_share,
    avg((glucose < 100)::INT) AS normal_glucose_share,
    avg((glucose >= 100 AND glucose < 126)::INT) AS impaired_glucose_share,
    avg((glucose >= 126)::INT) AS diabetes_share
FROM levels GROUP BY factor, factor_level
