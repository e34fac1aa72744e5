-- uses: district_evidence
WITH ordered AS (
    SELECT *, CASE diagnostic_group_code
        WHEN 'EXPANSION_CANDIDATE' THEN CASE
            WHEN trend_confidence IN ('high', 'medium') AND greatest(long_term, recent) = 1 THEN 1
            WHEN long_term + recent = -2 THEN 3 ELSE 2 END
        WHEN 'HIGH_UTILIZATION' THEN if(long_term = -1, 4, 5)
        WHEN 'LOCATION_REVIEW' THEN if(long_term = -1, 6, 7)
        WHEN 'LOW_UTILIZATION' THEN CASE WHEN long_term = -1 THEN 9 WHEN greatest(long_term, recent) = 1 THEN 8
            ELSE 10 END
        ELSE 11 END AS display_order
    FROM district_evidence
)
SELECT district, diagnostic_group_code,
    ['EXPAND_ACTIVELY', 'EXPAND_CONDITIONALLY', 'CHECK_DECLINE', 'MAINTAIN_AND_RECOVER', 'MAINTAIN_OPTIMIZE',
        'REVIEW_OPERATION', 'CHECK_FIT', 'ACTIVATE', 'REVIEW_STRUCTURE', 'REVIEW_LOW_USE', 'DATA_REVIEW'][display_order]
        AS recommended_action,
    display_order, evidence_strength
FROM ordered
