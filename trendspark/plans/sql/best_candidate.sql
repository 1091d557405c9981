SELECT *, count(*) OVER (PARTITION BY search_id) AS n_tied
FROM (
    SELECT search_id, penalty, alpha, l1_ratio, avg(accuracy) AS mean_accuracy,
           count(*) OVER (PARTITION BY search_id) AS n_eligible
    FROM (SELECT DISTINCT * FROM search_results WHERE fold BETWEEN 0 AND 7 AND isfinite(accuracy))
    GROUP BY search_id, penalty, alpha, l1_ratio
    HAVING count(*) = 8
    QUALIFY max(mean_accuracy) OVER (PARTITION BY search_id) - mean_accuracy <= 1e-12
)
QUALIFY row_number() OVER (
    PARTITION BY search_id
    ORDER BY alpha, l1_ratio, list_position(['l1', 'l2', 'elasticnet'], penalty) NULLS LAST, penalty
) = 1
