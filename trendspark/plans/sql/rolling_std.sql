SELECT asset, trade_date,
       CASE WHEN count(*) OVER days_2 = 2 THEN stddev_samp(ret) OVER days_2 END AS vol_2,
       CASE WHEN count(*) OVER days_21 = 21 THEN stddev_samp(ret) OVER days_21 * sqrt(21) END AS vol_21,
       CASE WHEN count(*) OVER days_63 = 63 THEN stddev_samp(ret) OVER days_63 * sqrt(63) END AS vol_63,
       CASE WHEN count(*) OVER days_126 = 126 THEN stddev_samp(ret) OVER days_126 * sqrt(126) END AS vol_126,
       CASE WHEN count(*) OVER days_252 = 252 THEN stddev_samp(ret) OVER days_252 * sqrt(252) END AS vol_252
FROM observations
WINDOW days_2 AS (PARTITION BY asset ORDER BY cal_idx RANGE 1 PRECEDING),
       days_21 AS (PARTITION BY asset ORDER BY cal_idx RANGE 20 PRECEDING),
       days_63 AS (PARTITION BY asset ORDER BY cal_idx RANGE 62 PRECEDING),
       days_126 AS (PARTITION BY asset ORDER BY cal_idx RANGE 125 PRECEDING),
       days_252 AS (PARTITION BY asset ORDER BY cal_idx RANGE 251 PRECEDING)
