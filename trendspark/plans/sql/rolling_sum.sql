SELECT asset, trade_date,
       CASE WHEN count(*) OVER days_21 = 21 THEN sum(ret) OVER days_21 END AS sum_21,
       CASE WHEN count(*) OVER days_63 = 63 THEN sum(ret) OVER days_63 END AS sum_63,
       CASE WHEN count(*) OVER days_126 = 126 THEN sum(ret) OVER days_126 END AS sum_126,
       CASE WHEN count(*) OVER days_252 = 252 THEN sum(ret) OVER days_252 END AS sum_252
FROM observations
WINDOW days_21 AS (PARTITION BY asset ORDER BY cal_idx RANGE 20 PRECEDING),
       days_63 AS (PARTITION BY asset ORDER BY cal_idx RANGE 62 PRECEDING),
       days_126 AS (PARTITION BY asset ORDER BY cal_idx RANGE 125 PRECEDING),
       days_252 AS (PARTITION BY asset ORDER BY cal_idx RANGE 251 PRECEDING)
