-- uses: chart_entries
SELECT * EXCLUDE (fetch_id, is_current, is_first) FROM chart_entries WHERE is_current
