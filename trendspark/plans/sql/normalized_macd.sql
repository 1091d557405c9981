SELECT asset, trade_date, q_8, q_16, q_32,
       CASE WHEN count(q_8) OVER one_year = 252 THEN q_8 / nullif(stddev_samp(q_8) OVER one_year, 0) END AS y_8,
       CASE WHEN count(q_16) OVER one_year = 252 THEN q_16 / nullif(stddev_samp(q_16) OVER one_year, 0) END AS y_16,
       CASE WHEN count(q_32) OVER one_year = 252 THEN q_32 / nullif(stddev_samp(q_32) OVER one_year, 0) END AS y_32
FROM (
    SELECT asset, trade_date,
           CASE WHEN count(*) OVER one_quarter = 63 AND min(price) OVER one_quarter < max(price) OVER one_quarter
                THEN stddev_samp(price) OVER one_quarter END AS spread,
           macd_8_24 / spread AS q_8, macd_16_48 / spread AS q_16, macd_32_96 / spread AS q_32
    FROM macd JOIN price_index USING (asset, trade_date)
    WINDOW one_quarter AS (PARTITION BY asset ORDER BY trade_date ROWS 62 PRECEDING)
)
WINDOW one_year AS (PARTITION BY asset ORDER BY trade_date ROWS 251 PRECEDING)
