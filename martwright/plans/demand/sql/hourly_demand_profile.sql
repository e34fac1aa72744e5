-- uses: hourly_demand_features
SELECT is_weekend, weather, hour_no, count(*) AS hours, avg(demand) AS mean_demand, max(demand) AS peak_demand
FROM hourly_demand_features GROUP BY ALL
