SELECT DISTINCT asset, trade_date, split,
       CASE WHEN isfinite(signal_value) THEN signal_value END AS signal_value
FROM split_signals
