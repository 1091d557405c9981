SELECT asset, trade_date,
       CASE WHEN split IS NULL THEN 'returns' WHEN ret IS NULL THEN 'signals' ELSE 'both' END AS side,
       ret, signal_value
FROM observations FULL JOIN signal_days USING (asset, trade_date)
