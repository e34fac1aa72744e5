WITH possible AS (
    SELECT * REPLACE (
            if(height_cm BETWEEN 100 AND 230, height_cm, NULL) AS height_cm,
            if(weight_kg BETWEEN 25 AND 250, weight_kg, NULL) AS weight_kg,
            if(waist_cm BETWEEN 40 AND 200, waist_cm, NULL) AS waist_cm,
            if(systolic BETWEEN 60 AND 260, systolic, NULL) AS systolic,
            if(diastolic BETWEEN 30 AND 160, diastolic, NULL) AS diastolic,
            if(glucose BETWEEN 30 AND 700, glucose, NULL) AS glucose),
        list_count([c.height_cm, c.weight_kg, c.waist_cm, c.systolic, c.diastolic, c.glucose]) AS given
    FROM (SELECT DISTINCT * FROM health_checkups) c
), readings AS (
    SELECT checkup_id, value, quantile_cont(value, [0.25, 0.75]) OVER (PARTITION BY measure) AS q
    FROM (SELECT checkup_id, unnest(range(6)) AS measure,
        unnest([height_cm, weight_kg, waist_cm, systolic, diastolic, glucose]) AS value FROM possible)
), counted AS (
    SELECT checkup_id, count(value) AS remaining,
        count(*) FILTER (round(value, 9)
            NOT BETWEEN round(2.5 * q[1] - 1.5 * q[2], 9) AND round(2.5 * q[2] - 1.5 * q[1], 9)) AS extreme
    FROM readings GROUP BY checkup_id
), grouped AS (
    SELECT * REPLACE (
        ifnull(gender, (SELECT gender FROM possible GROUP BY 1 ORDER BY count(gender) DESC, 1 LIMIT 1)) AS gender,
        ifnull(age_band, (SELECT age_band FROM possible GROUP BY 1 ORDER BY count(age_band) DESC, 1 LIMIT 1))
            AS age_band,
        ifnull(smoking, (SELECT smoking FROM possible GROUP BY 1 ORDER BY count(smoking) DESC, 1 LIMIT 1)) AS smoking,
        ifnull(drinking, (SELECT drinking FROM possible GROUP BY 1 ORDER BY count(drinking) DESC, 1 LIMIT 1))
            AS drinking)
    FROM possible
)
SELECT checkup_id, gender, age_band, smoking, drinking, height_cm, weight_kg,
    coalesce(waist_cm, median(waist_cm) OVER peers, median(waist_cm) OVER ()) AS waist_cm,
    ifnull(sight_left, median(nullif(sight_left, 9.9)) OVER ()) AS sight_left,
    ifnull(sight_right, median(nullif(sight_right, 9.9)) OVER ()) AS sight_right,
    coalesce(systolic, median(systolic) OVER peers, median(systolic) OVER ()) AS systolic,
    coalesce(diastolic, median(diastolic) OVER peers, median(diastolic) OVER ()) AS diastolic,
    coalesce(glucose, median(glucose) OVER peers, median(glucose) OVER ()) AS glucose,
    (given - remaining)::INT AS blanked_count, extreme::INT AS extreme_count
FROM grouped JOIN counted USING (checkup_id)
WINDOW peers AS (PARTITION BY gender, age_band)
