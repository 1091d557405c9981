SELECT run_id, count(*) FILTER (label = 1) AS n_up, count(*) FILTER (label = -1) AS n_down,
       (sum(mid_rank) FILTER (label = 1) - n_up * (n_up + 1) / 2) / nullif(n_up * n_down, 0) AS auc
FROM (
    SELECT run_id, label, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM usable_scores
    WINDOW by_score AS (PARTITION BY run_id ORDER BY score)
)
GROUP BY run_id
