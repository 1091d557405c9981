SELECT model_id, trade_date, asset, 1 / (1 + exp(-margin)) AS probability, if(margin > 0, 1, -1) AS prediction
FROM (
    SELECT *, intercept + list_sum([coefs[i] * (x[i] - means[i]) / scales[i] FOR i IN range(1, 6)]) AS margin
    FROM logistic_models
    JOIN (SELECT asset, trade_date, [nr_1, nr_21, nr_63, nr_126, nr_252] AS x FROM feature_table) USING (asset)
    WHERE [len(means), len(scales), len(coefs)] = [5, 5, 5] AND list_min(scales) > 0
      AND len([w FOR w IN means || scales || coefs || [intercept] IF isfinite(w)]) = 16
)
