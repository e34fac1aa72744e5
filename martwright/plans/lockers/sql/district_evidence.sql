-- uses: district_demand_supply, district_diagnostic, district_trend
-- Everything that the decision rules look at, with the two signals as -1, 0 or 1.
SELECT *,
    CASE long_term_signal WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS long_term,
    CASE recent_signal WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS recent,
    CASE WHEN data_confidence = 'low' OR trend_confidence = 'limited' THEN 'limited'
        WHEN data_confidence = 'high' AND trend_confidence = 'high' AND status_conflict_count = 0 THEN 'high'
        ELSE 'medium' END AS evidence_strength
FROM district_demand_supply JOIN district_diagnostic USING (district) LEFT JOIN district_trend USING (district)
