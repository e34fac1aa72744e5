-- uses: locker_panel_build, district_final_action
SELECT locker_stat_id, period, district, facility_name, period[:4]::INT AS usage_year, usage_count, monthly_avg_usage,
    avg(monthly_avg_usage) FILTER (period = '2021') OVER peers AS district_usage_2021,
    avg(monthly_avg_usage) FILTER (period = '2022') OVER peers AS district_usage_2022,
    avg(monthly_avg_usage) FILTER (period = '2023') OVER peers AS district_usage_2023,
    avg(monthly_avg_usage) FILTER (period = '2024') OVER peers AS district_usage_2024,
    avg(monthly_avg_usage) FILTER (period = '2025') OVER peers AS district_usage_2025,
    avg(monthly_avg_usage) FILTER (period = '2026_h1') OVER peers AS district_usage_2026_h1,
    diagnostic_group_code, final_action_code
FROM locker_panel_build LEFT JOIN district_final_action USING (district)
WHERE district IS NOT NULL
WINDOW peers AS (PARTITION BY district)
