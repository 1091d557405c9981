SELECT asset, trade_date, record_id, CASE WHEN isfinite(ret) THEN ret END AS ret
FROM daily_returns
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset, trade_date ORDER BY record_id DESC) = 1
