SELECT asset, trade_date, split,
       list(signal_value) OVER (
           PARTITION BY asset, split ORDER BY trade_date ROWS BETWEEN 63 PRECEDING AND 1 PRECEDING
       ) AS seq,
       signal_value AS target
FROM signal_days
WHERE signal_value IS NOT NULL
QUALIFY len(seq) = 63
