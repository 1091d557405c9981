SELECT asset, trade_date, ret, cal_idx,
       row_number() OVER (PARTITION BY asset ORDER BY trade_date) - 1 AS obs_idx
FROM merge_returns JOIN trading_calendar USING (trade_date)
WHERE ret IS NOT NULL
