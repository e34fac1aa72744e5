SELECT dimension, ifnull(segment, 'unknown') AS segment, count(*) FILTER (arm = 'A') AS users_a,
    count(*) FILTER (arm = 'B') AS users_b, users_b / count(*) AS share_b
FROM (
    SELECT arm, unnest(['gender', 'age', 'user_type']) AS dimension,
        unnest([gender, CASE WHEN age BETWEEN 1 AND 19 THEN '10s' WHEN age BETWEEN 20 AND 59 THEN (age // 10) || '0s'
            WHEN age BETWEEN 60 AND 100 THEN '60s+' END, user_type]) AS segment
    FROM members WHERE arm IN ('A', 'B')
)
GROUP BY 1, 2
