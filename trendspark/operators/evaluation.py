"""Evaluation metrics for direction classifiers.

The metrics take rows with a ``label`` of -1 or 1 and a finite ``score``, and are computed per
group of the ``by`` columns. A group may be a pooled run that is too large for one task.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.numeric import is_finite
from trendspark.functions.trading import DOWN, UP, direction
from trendspark.operators.ordering import SlicedOrder
from trendspark.operators.partitioning import with_group_totals
from trendspark.operators.reshape import stack
from trendspark.sources.scratch import materialize

THRESHOLD = 0.5


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return distinct rows with a valid label and a finite score. Supports streaming DataFrames."""
    return scores.filter(F.col("label").isin(DOWN, UP) & is_finite("score")).distinct()


def confusion_counts(
    scores: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Count true and false positives and negatives, and add ``accuracy``. Supports streaming DataFrames."""
    counts = scores.groupBy(*by).agg(
        _confusion_cell_count(UP, UP, threshold).alias("tp"),
        _confusion_cell_count(UP, DOWN, threshold).alias("fn"),
        _confusion_cell_count(DOWN, UP, threshold).alias("fp"),
        _confusion_cell_count(DOWN, DOWN, threshold).alias("tn"),
    )
    return counts.withColumn(
        "accuracy", F.expr("try_divide(tp + tn, tp + fn + fp + tn)")
    )


def confusion_matrix(
    scores: DataFrame, by: Sequence[str], thresholds: Sequence[float] = (THRESHOLD,)
) -> DataFrame:
    """Return one row per threshold, actual direction and predicted direction, including zero counts."""
    cells = list(product(thresholds, (DOWN, UP), (DOWN, UP)))
    counts = scores.groupBy(*by).agg(
        F.array(
            *(
                _confusion_cell_count(actual, pred, threshold)
                for threshold, actual, pred in cells
            )
        ).alias("counts")
    )
    cases = (
        {
            "threshold": float(threshold),
            "actual": actual,
            "predicted": pred,
            "n": F.get("counts", i),
        }
        for i, (threshold, actual, pred) in enumerate(cells)
    )
    return stack(counts, by, cases)


def classification_metrics(
    scores: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute accuracy, plus precision and recall for the up class (0 when undefined)."""
    return confusion_counts(scores, by, threshold).selectExpr(
        *by,
        "tp + fn + fp + tn AS n",
        "accuracy",
        "coalesce(try_divide(tp, tp + fp), 0D) AS precision_up",
        "coalesce(try_divide(tp, tp + fn), 0D) AS recall_up",
    )


class RocAnalysis:
    """Computes the exact ROC curve and AUC from one distributed sort of the distinct scores."""

    def __init__(self, scores: DataFrame, by: Sequence[str]):
        self._by = list(by)
        self._order = SlicedOrder(by, [F.desc("score")])
        self._steps = self._order.cut(_steps(scores, by))

    def auc(self) -> DataFrame:
        """Return the fraction of (up, down) pairs ranked correctly, ties counting half; null if there are no pairs."""
        return (
            self._with_counts(self._steps)
            .groupBy(*self._by)
            .agg(
                F.sum("up").alias("n_up"),
                F.sum("down").alias("n_down"),
                _trapezoid_area().alias("auc"),
            )
        )

    def curve(self) -> DataFrame:
        """Return the ROC curve from the origin, dropping intermediate points between two equal steps."""
        steps = self._steps.withColumn("step", F.struct("up", "down"))
        points = self._with_counts(self._order.lead(steps, "step", "next_step"))
        is_first = F.expr("tp = up AND fp = down")
        vertices = points.filter(
            is_first | ~F.col("step").eqNullSafe(F.col("next_step"))
        )
        numbered = self._order.running_sums(vertices, {"point_no": F.lit(1)})
        point = F.struct("point_no", F.col("score").alias("threshold"), "tp", "fp")
        origin = F.expr(
            "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
        )
        with_origin = F.when(is_first, F.array(origin, point)).otherwise(F.array(point))
        return (
            numbered.select(*self._by, F.inline(with_origin), "tp_total", "fp_total")
            .withColumns(
                {
                    "tpr": F.try_divide("tp", "tp_total"),
                    "fpr": F.try_divide("fp", "fp_total"),
                }
            )
            .drop("tp_total", "fp_total")
        )

    def _with_counts(self, steps: DataFrame) -> DataFrame:
        return self._order.running_sums(steps, {"tp": "up", "fp": "down"})


def small_group_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``auc`` for groups of bounded size, such as one asset's daily rows."""
    score_window = Window.partitionBy(*by).orderBy(F.desc("score"))
    points = _steps(scores, by).withColumn("tp", F.sum("up").over(score_window))
    return points.groupBy(*by).agg(_trapezoid_area().alias("auc"))


def approximate_auc(
    scores: DataFrame,
    by: Sequence[str],
    n_quantiles: int = 500,
    accuracy: int = 2_000,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Approximate the AUC from one mergeable quantile sketch per label, without sorting the scores.

    Each label's scores are replaced by evenly spaced quantiles. The rank error is at most
    ``1 / (2 * n_quantiles) + 1 / accuracy`` regardless of clustering or ties, so the AUC error
    is at most twice that: 0.003 at the defaults. The AUC is null for a group with only one
    label. ``extra_aggs`` are additional aliased aggregates to compute in the same pass.
    """
    levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles!r}D' for i in range(n_quantiles))})"
    )
    is_up = F.col("label") == UP
    group_stats = scores.groupBy(*by).agg(
        F.count_if(is_up).alias("n_up"),
        F.count_if(~is_up).alias("n_down"),
        *extra_aggs,
        F.percentile_approx(F.when(is_up, F.col("score")), levels, accuracy).alias(
            "_up"
        ),
        F.percentile_approx(F.when(~is_up, F.col("score")), levels, accuracy).alias(
            "_down"
        ),
    )
    id_cols = group_stats.columns[:-2]
    cases = [
        {"label": UP, "scores": F.col("_up")},
        {"label": DOWN, "scores": F.col("_down")},
    ]
    return small_group_auc(
        stack(group_stats, id_cols, cases).withColumn("score", F.explode("scores")),
        id_cols,
    )


def rank_models(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rank each asset's models by number of correct predictions; ties share a rank."""
    models = predictions.groupBy(*by, "asset").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_right"),
    )
    models = materialize(
        models.withColumn("accuracy", F.col("n_right") / F.col("n_test")), "accuracy"
    )
    rank_window = Window.partitionBy("asset").orderBy(F.desc("n_right"))
    preceding_window = rank_window.rangeBetween(Window.unboundedPreceding, -1)
    ranked = with_group_totals(
        models, ["asset", "n_right"], {"place": (F.sum, F.lit(1))}, by, preceding_window
    )
    return ranked.withColumn("place", (1 + F.coalesce("place", F.lit(0))).cast("int"))


def _confusion_cell_count(actual: int, predicted: int, threshold: float) -> Column:
    return F.count_if(
        (F.col("label") == actual) & (direction("score", threshold) == predicted)
    )


def _steps(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the ``up`` and ``down`` rows for each distinct score."""
    is_up = F.col("label") == UP
    return scores.groupBy(*by, "score").agg(
        F.count_if(is_up).alias("up"), F.count_if(~is_up).alias("down")
    )


def _trapezoid_area() -> Column:
    """Apply the trapezoidal rule to steps with a cumulative ``tp``, using doubles so pair counts don't overflow."""
    n_pairs = F.sum("up").cast("double") * F.sum("down")
    return F.try_divide(F.sum(F.col("down") * (F.col("tp") - F.col("up") / 2)), n_pairs)
