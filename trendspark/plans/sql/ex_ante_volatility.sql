SELECT asset, trade_date, deviation * sqrt(261) AS vol FROM weighted_deviations WHERE kind = 'ex_ante'
