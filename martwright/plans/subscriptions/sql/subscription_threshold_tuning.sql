-- uses: ab_unit_table
WITH verdicts AS (
    SELECT threshold_pct, subscription_type IS NOT DISTINCT FROM 'yearly' AS positive,
        visits > 0 AND 100 * clicks_yearly >= threshold_pct * visits AS flagged
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM ab_unit_table)
), scores AS (
    SELECT threshold_pct, count(*) FILTER (positive AND flagged) AS true_positives,
        count(*) FILTER (NOT positive AND flagged) AS false_positives,
        count(*) FILTER (positive AND NOT flagged) AS false_negatives,
        count(*) FILTER (NOT positive AND NOT flagged) AS true_negatives,
        ifnull(avg(positive::INT) FILTER (flagged), 0) AS "precision",
        ifnull(avg(flagged::INT) FILTER (positive), 0) AS recall,
        2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1) AS f1,
        avg((positive = flagged)::INT) AS accuracy
    FROM verdicts GROUP BY threshold_pct
)
SELECT *, row_number() OVER (ORDER BY accuracy >= 0.88 DESC, f1 DESC, threshold_pct) = 1 AS is_best FROM scores
