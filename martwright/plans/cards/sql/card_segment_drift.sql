WITH cells AS (
    SELECT feature, if(isnan(value), NULL, value) AS value, right(cust_id, 1) IN ('0', '5') AS is_new
    FROM (SELECT cust_id, COLUMNS(* EXCLUDE cust_id)::DOUBLE FROM card_holders)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE cust_id)))
), ranked AS (
    SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS reached,
        count(*) OVER (PARTITION BY feature) AS known
    FROM cells WHERE NOT is_new AND value IS NOT NULL
), bins AS (
    SELECT feature, bin_no::INT AS bin_no,
        min(value) FILTER (bin_no BETWEEN 1 AND 9 AND 10 * reached >= bin_no * known) AS upper_edge
    FROM (SELECT DISTINCT feature, unnest(range(11)) AS bin_no FROM cells) LEFT JOIN ranked USING (feature)
    GROUP BY ALL
), placed AS (
    SELECT feature, is_new, if(value IS NULL, 0, 1 + len([edge FOR edge IN edges IF edge < value])) AS bin_no
    FROM cells JOIN (SELECT feature, list(upper_edge) AS edges FROM bins GROUP BY ALL) USING (feature)
), shares AS (
    SELECT feature, bins.bin_no, upper_edge,
        count(*) FILTER (NOT is_new) AS baseline_count, count(*) FILTER (is_new) AS new_count,
        baseline_count / nullif(sum(baseline_count) OVER (PARTITION BY feature), 0) AS baseline_share,
        new_count / nullif(sum(new_count) OVER (PARTITION BY feature), 0) AS new_share
    FROM bins LEFT JOIN placed USING (feature, bin_no)
    GROUP BY feature, bins.bin_no, upper_edge
), floored AS (
    SELECT *, if(baseline_share < 0.0001, 0.0001, baseline_share) AS p, if(new_share < 0.0001, 0.0001, new_share) AS q
    FROM shares
)
SELECT * EXCLUDE (p, q), sum((q - p) * ln(q / p)) OVER (PARTITION BY feature) AS psi, psi > 0.25 AS is_drifted
FROM floored
