-- uses: chart_entries
SELECT market, chart_date, movie_code, title, chart_rank, audience, sales_amount, screens, shows, fetch_id
FROM chart_entries WHERE is_current
