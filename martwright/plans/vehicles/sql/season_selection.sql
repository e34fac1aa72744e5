-- uses: series_autocorrelations, series_periodogram
WITH evidence AS (
    SELECT series_level, series_name, lag AS period, acf,
        first(spectral_power ORDER BY round(abs(cycles * spectrum.period / lag - cycles), 9), cycles) AS spectral_power
    FROM series_autocorrelations JOIN series_periodogram spectrum USING (series_level, series_name)
    WHERE lag IN (3, 6, 12) GROUP BY series_level, series_name, lag, acf
), ranked AS (
    SELECT *, (rank() OVER (series ORDER BY acf DESC) + rank() OVER (series ORDER BY spectral_power DESC))::INT
        AS rank_sum
    FROM evidence WINDOW series AS (PARTITION BY series_level, series_name)
)
SELECT *, row_number() OVER (PARTITION BY series_level, series_name ORDER BY rank_sum, period) = 1 AS is_selected
FROM ranked
