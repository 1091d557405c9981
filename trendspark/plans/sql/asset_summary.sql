SELECT row_number() OVER (ORDER BY asset_class NULLS LAST, description NULLS LAST, asset) AS row_no,
       asset, asset_class, description, start_date, round_even(COLUMNS('^(mean|std|skew|kurt|sharpe)$'), 4)
FROM asset_list JOIN (
    SELECT asset, min(trade_date) AS start_date, min(pct_change) < max(pct_change) AS varies,
           avg(pct_change) * 252 AS mean, stddev_samp(pct_change) * sqrt(252) AS std,
           if(varies, skewness(pct_change), NULL) AS skew, if(varies, kurtosis(pct_change), NULL) AS kurt,
           if(varies, mean / std, NULL) AS sharpe
    FROM price_index
    GROUP BY asset
) USING (asset)
