SELECT DISTINCT * FROM holdout_scores WHERE label IN (-1, 1) AND isfinite(score)
