-- uses: card_cells
WITH logs AS (
    SELECT feature, ln(1 + value) AS x FROM card_cells
    WHERE value >= 0
        AND feature IN ('balance', 'purchases', 'cash_advance', 'credit_limit', 'payments', 'minimum_payments')
), ranges AS (
    SELECT feature, count(*) AS n, if(min(x) = max(x), min(x) - 0.5, min(x)) AS low,
        if(min(x) = max(x), 1, max(x) - min(x)) / 45 AS width
    FROM logs GROUP BY feature
), bins AS (
    SELECT *, low + (bin_no - 1) * width AS lower_edge, low + bin_no * width AS upper_edge
    FROM (SELECT *, unnest(range(1, 46))::INT AS bin_no FROM ranges)
)
SELECT bins.feature, bin_no, lower_edge, upper_edge, count(x) AS value_count, count(x) / (n * width) AS density
FROM bins LEFT JOIN logs ON logs.feature = bins.feature AND x >= lower_edge AND (x < upper_edge OR bin_no = 45)
GROUP BY bins.feature, bin_no, lower_edge, upper_edge, n, width
