-- uses: user_visits
SELECT * EXCLUDE (depth) FROM user_visits
