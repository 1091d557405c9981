SELECT search_id, l1_ratio,
       avg(mean_accuracy) FILTER (alpha = 0.0011) AS alpha_0011,
       avg(mean_accuracy) FILTER (alpha = 0.0012) AS alpha_0012,
       avg(mean_accuracy) FILTER (alpha = 0.0013) AS alpha_0013
FROM cv_scores
GROUP BY search_id, l1_ratio
