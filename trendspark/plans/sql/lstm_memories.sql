WITH RECURSIVE usable AS MATERIALIZED (
    SELECT model_id, asset, units AS u, out_weights, out_bias,
           [list_slice(kernel || recurrent || bias, j, -1, 4 * units) FOR j IN range(1, 4 * units + 1)] AS by_column
    FROM lstm_classifiers
    WHERE units > 0 AND len(kernel) = 20 * units::BIGINT AND len(recurrent) = 4 * units::DOUBLE * units
      AND len(bias) = 4 * units::BIGINT AND len(out_weights) = units
      AND len([w FOR w IN kernel || recurrent || bias || out_weights || [out_bias] IF isfinite(w) IS NOT TRUE]) = 0
),
days AS MATERIALIZED (
    SELECT asset, trade_date, [nr_1, nr_21, nr_63, nr_126, nr_252] AS x,
           row_number() OVER (PARTITION BY asset ORDER BY trade_date) AS n_seen
    FROM feature_table
),
states AS (
    SELECT model_id, 0::BIGINT AS n_seen, [0::DOUBLE FOR j IN range(u)] AS hidden, [0::DOUBLE FOR j IN range(u)] AS cell
    FROM usable
    UNION ALL
    SELECT model_id, n_seen, [tanh(c[j]) / (1 + exp(-z[3 * u + j])) FOR j IN range(1, u + 1)], c
    FROM (
        SELECT *, [cell[j] / (1 + exp(-z[u + j])) + tanh(z[2 * u + j]) / (1 + exp(-z[j])) FOR j IN range(1, u + 1)] AS c
        FROM (
            SELECT model_id, days.n_seen, u, cell, [list_dot_product(w, x || hidden || [1]) FOR w IN by_column] AS z
            FROM states JOIN usable USING (model_id)
            JOIN days ON days.asset = usable.asset AND days.n_seen = states.n_seen + 1
        )
    )
)
SELECT model_id, trade_date, asset, n_seen, hidden, cell,
       1 / (1 + exp(-list_dot_product(hidden, out_weights) - out_bias)) AS probability,
       if(probability > 0.5, 1, -1) AS prediction
FROM states JOIN usable USING (model_id) JOIN days USING (asset, n_seen)
