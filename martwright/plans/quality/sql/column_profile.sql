WITH cells AS (
    SELECT 'card_holders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM card_holders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vehicle_months' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicle_months)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'app_events' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM app_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, column_name, ordinal_position::INT AS column_position,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
)
SELECT table_name, column_name, column_position, data_type, count(*) AS row_count,
    count(*) - count(cell) AS null_count, null_count / row_count AS null_rate,
    if(data_type = 'string', count(*) FILTER (cell SIMILAR TO '[\s\v\x85\p{Z}]*'), NULL) AS blank_count,
    count(DISTINCT if(data_type = 'double' AND cell = '-0.0', '0.0', cell)) AS distinct_count,
    if(data_type IN ('int', 'bigint', 'double'), count(*) FILTER (try_cast(cell AS DOUBLE) = 0) / row_count, NULL)
        AS zero_rate
FROM cells JOIN declared USING (table_name, column_name)
GROUP BY table_name, column_name, column_position, data_type
