-- uses: card_cells
WITH ranked AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        rank() OVER by_a + count(*) OVER by_a AS rank_a, rank() OVER by_b + count(*) OVER by_b AS rank_b
    FROM card_cells a JOIN card_cells b USING (cust_id) WHERE a.feature < b.feature AND a.value + b.value IS NOT NULL
    WINDOW by_a AS (PARTITION BY a.feature, b.feature ORDER BY a.value),
        by_b AS (PARTITION BY a.feature, b.feature ORDER BY b.value)
)
SELECT feature_a, feature_b, count(*) AS pair_count, nullif(corr(rank_a, rank_b), 'nan'::DOUBLE) AS rho
FROM ranked GROUP BY ALL
