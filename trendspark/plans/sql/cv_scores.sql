SELECT search_id, penalty, alpha, l1_ratio, count(*) AS n_folds,
       count(*) FILTER (isfinite(accuracy)) AS n_scored,
       avg(accuracy) FILTER (isfinite(accuracy)) AS mean_accuracy,
       avg(auc) FILTER (isfinite(auc)) AS mean_auc
FROM (SELECT DISTINCT * FROM search_results)
GROUP BY search_id, penalty, alpha, l1_ratio
