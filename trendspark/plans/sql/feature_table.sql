SELECT asset, trade_date, ret, ret / vol_2 AS nr_1, sum_21 / vol_21 AS nr_21, sum_63 / vol_63 AS nr_63,
       sum_126 / vol_126 AS nr_126, sum_252 / vol_252 AS nr_252, label, known_label IS NOT NULL AS has_trend
FROM observations
JOIN rolling_sum USING (asset, trade_date)
JOIN rolling_std USING (asset, trade_date)
JOIN trend_label USING (asset, trade_date)
WHERE vol_252 IS NOT NULL AND vol_2 > 0
