SELECT asset, trade_date, if(trend > 0, 1, -1) AS label,
       CASE WHEN trend IS NOT NULL THEN label END AS known_label,
       lead(known_label) OVER (PARTITION BY asset ORDER BY trade_date) AS next_label
FROM signal_table
