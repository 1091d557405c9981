SELECT asset, trade_date,
       mean_8 - mean_24 AS macd_8_24, mean_16 - mean_48 AS macd_16_48, mean_32 - mean_96 AS macd_32_96
FROM ewm_mean
