-- uses: district_evidence
SELECT district, round(100 * (pressure / nullif(pressure_median, 0) - 1), 9) AS pressure_distance_pct,
    round(100 * (utilization / nullif(utilization_median, 0) - 1), 9) AS utilization_distance_pct,
    ifnull(pressure_distance_pct BETWEEN -10 AND 10, false) AS is_pressure_borderline,
    ifnull(utilization_distance_pct BETWEEN -10 AND 10, false) AS is_utilization_borderline,
    long_term * recent = -1 AS has_signal_conflict,
    CASE WHEN data_confidence = 'low' THEN 'LOW_COVERAGE' WHEN trend_confidence = 'limited' THEN 'SMALL_PANEL'
        WHEN has_signal_conflict THEN 'OPPOSITE_SIGNALS' WHEN status_conflict_count > 0 THEN 'STATUS_CONFLICT'
        WHEN is_pressure_borderline THEN if(is_utilization_borderline, 'BOTH_BORDERLINE', 'PRESSURE_BORDERLINE')
        WHEN is_utilization_borderline THEN 'UTILIZATION_BORDERLINE' ELSE 'NONE' END AS primary_caution,
    primary_caution != 'NONE' AS requires_manual_review,
    diagnostic_group_code = 'EXPANSION_CANDIDATE' AND (evidence_strength = 'limited' OR has_signal_conflict)
        AS expansion_requires_extra_review
FROM district_evidence
