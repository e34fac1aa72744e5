-- uses: district_evidence
-- Leaves out decision_rationale, whose wording is free.
SELECT district, diagnostic_group_code,
    CASE diagnostic_group_code
        WHEN 'DATA_CHECK' THEN 'DATA_REVIEW'
        WHEN 'EXPANSION_CANDIDATE' THEN CASE
            WHEN trend_confidence = 'limited' THEN 'EXPANSION_AFTER_DATA_CHECK'
            WHEN long_term + recent = -2 THEN 'DEMAND_DECLINE_CHECK'
            WHEN long_term >= 0 AND recent = 1 THEN 'EXPANSION_PRIORITY' ELSE 'EXPANSION_CONDITIONAL' END
        WHEN 'HIGH_UTILIZATION' THEN if(long_term = -1, 'MAINTAIN_AND_RECOVER', 'MAINTAIN_OPTIMIZE')
        WHEN 'LOCATION_REVIEW' THEN if(long_term = -1, 'LOCATION_OPERATION_REVIEW', 'LOCATION_FIT_CHECK')
        ELSE CASE long_term
            WHEN 1 THEN if(recent = -1, 'ACTIVATE_AND_MONITOR', 'ACTIVATION_PRIORITY')
            WHEN -1 THEN if(recent = 1, 'RECOVERY_POTENTIAL_CHECK', 'LOW_UTILIZATION_REVIEW')
            ELSE 'LOW_UTILIZATION_IMPROVEMENT' END
    END AS final_action_code,
    CASE diagnostic_group_code WHEN 'EXPANSION_CANDIDATE' THEN if(final_action_code = 'EXPANSION_PRIORITY', 1, 2)
        WHEN 'DATA_CHECK' THEN 4 ELSE 3 END AS action_tier,
    evidence_strength
FROM district_evidence
