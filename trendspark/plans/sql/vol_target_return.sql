SELECT variant, asset, trade_date, exposure, exposure * ret AS strat_ret
FROM (
    SELECT asset, trade_date, ret, position * 0.15 / nullif(std_calendar, 0) AS same_day,
           lag(same_day) OVER (PARTITION BY asset ORDER BY trade_date) / sqrt(252) AS lagged
    FROM observations JOIN signal_table USING (asset, trade_date) JOIN ewm_std USING (asset, trade_date)
) UNPIVOT INCLUDE NULLS (exposure FOR variant IN (same_day, lagged))
