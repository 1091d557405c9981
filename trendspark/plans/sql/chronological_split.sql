SELECT asset, trade_date,
       row_number() OVER (PARTITION BY asset ORDER BY trade_date) - 1 AS row_no,
       if(row_no < 9 * count(*) OVER (PARTITION BY asset) // 10, 'train', 'test') AS asset_split,
       if(dense_rank() OVER (ORDER BY trade_date) <= 9 * count(DISTINCT trade_date) OVER () // 10, 'train', 'test')
           AS pooled_split
FROM rolling_std
WHERE vol_252 IS NOT NULL AND vol_2 > 0
