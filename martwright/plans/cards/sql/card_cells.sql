-- One row per customer and feature, with the feature's position in the table.
SELECT cust_id, feature, ordinal_position AS position, value
FROM (SELECT cust_id, COLUMNS(* EXCLUDE (cust_id))::DOUBLE FROM card_holders)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (cust_id))))
JOIN information_schema.columns ON table_name = 'card_holders' AND column_name = feature
