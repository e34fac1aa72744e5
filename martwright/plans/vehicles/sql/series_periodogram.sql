-- uses: detrended_history
SELECT series_level, series_name, cycles, n / cycles AS period,
    2 / n * (sum(r * cos(2 * pi() * cycles * t / n)) ** 2 + sum(r * sin(2 * pi() * cycles * t / n)) ** 2)
        AS spectral_power
FROM (SELECT *, unnest(range(1, n // 2 + 1))::INT AS cycles FROM detrended_history)
GROUP BY series_level, series_name, cycles, n
