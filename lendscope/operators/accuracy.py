"""Accuracy metrics for binary predictions and probabilities. These need only aggregation, with no sorting.

Input rows have a ``score`` in [0, 1] and a ``label`` of 0 or 1; ``by`` lists the grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, when

from lendscope.functions import confusion
from lendscope.functions.numeric import critical_z, grid_step, log_loss, squared_error
from lendscope.functions.sql import double

# A Brier score is excellent below the first value and bad above the second.
BRIER_EXCELLENT = 0.1
BRIER_BAD = 0.2


def confusion_matrix(
    df: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Return ``n`` and the confusion matrix counts, predicting positive for scores at or above ``threshold``."""
    return df.groupBy(*by).agg(
        count("*").alias("n"), *confusion.confusion_count_aggs(threshold)
    )


def confusion_on_grid(
    df: DataFrame, by: Sequence[str] = (), steps: int = 100
) -> DataFrame:
    """Return the confusion matrix counts at each threshold ``step / steps``, for ``step`` from 0 to ``steps``.

    Each row is counted once, at the highest threshold it meets; those counts are then accumulated.
    """
    step_counts_df = df.groupBy(
        *by, grid_step("score", steps).alias("reached"), "label"
    ).count()
    grouped_df = step_counts_df.groupBy(*by).agg(
        expr("collect_list(struct(reached, label, count)) AS tallies")
    )

    def build_count_sql(comparison: str, label: int) -> str:
        increment_sql = (
            f"IF(t.reached {comparison} step AND t.label = {label}, t.count, 0)"
        )
        return f"aggregate(tallies, 0L, (total, t) -> total + {increment_sql})"

    return grouped_df.withColumn(
        "step", expr(f"explode(sequence(0, {steps}))")
    ).selectExpr(
        *by,
        "step",
        f"{build_count_sql('>=', 1)} AS tp",
        f"{build_count_sql('>=', 0)} AS fp",
        f"{build_count_sql('<', 1)} AS fn",
        f"{build_count_sql('<', 0)} AS tn",
    )


def reliability_bins(
    df: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Return predicted and observed rates per equal-width score bin, numbered from 1; the last includes score 1."""
    return _aggregate_by_bin(df, by, bins).selectExpr(
        *by,
        "bin",
        "n",
        "positives",
        "predicted / n AS mean_score",
        "positives / n AS observed_rate",
    )


def probability_quality(
    df: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute ``n``, ``default_rate``, ``mean_probability``, ``brier``, ``log_loss`` and ``ece`` per group.

    ``brier_grade`` categorizes the Brier score. ``ece`` is the expected calibration error: the weighted mean
    absolute difference between predicted and observed rates over the bins of :func:`reliability_bins`.
    """
    metrics_df = (
        _aggregate_by_bin(df, by, bins)
        .groupBy(*by)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(positives) / sum(n) AS default_rate"),
            expr("sum(predicted) / sum(n) AS mean_probability"),
            expr("sum(squared_error) / sum(n) AS brier"),
            expr("sum(loss) / sum(n) AS log_loss"),
            expr("sum(abs(positives - predicted)) / sum(n) AS ece"),
        )
    )
    brier = col("brier")
    grade = (
        when(brier < BRIER_EXCELLENT, "excellent")
        .when(brier > BRIER_BAD, "bad")
        .otherwise("fair")
    )
    return metrics_df.withColumn("brier_grade", grade)


def backtest_grades(
    df: DataFrame, by: Sequence[str], edges: Sequence[float], confidence: float = 0.99
) -> DataFrame:
    """Test whether observed defaults differ significantly from predicted defaults in each rating ``grade``.

    A row's grade is 1 plus the number of ``edges`` at or below its score. ``z`` is the difference in standard
    deviations of the default count, assuming calibrated scores and independent loans. The ``verdict``
    is 'consistent', 'risk_understated' or 'risk_overstated'.
    """
    grade_sql = " + ".join(["1", *(f"int(score >= {double(edge)})" for edge in edges)])
    grades_df = df.groupBy(*by, expr(f"{grade_sql} AS grade")).agg(
        expr("count(*) AS n"),
        expr("sum(score) AS predicted"),
        expr("sum(label) AS observed"),
        expr("sqrt(sum(score * (1 - score))) AS deviation"),
    )
    tolerance_sql = f"{double(critical_z(confidence))} * deviation"
    verdict = f"""CASE WHEN observed - predicted > {tolerance_sql} THEN 'risk_understated'
                       WHEN predicted - observed > {tolerance_sql} THEN 'risk_overstated'
                       ELSE 'consistent' END"""
    result_df = grades_df.selectExpr(
        "*", "try_divide(observed - predicted, deviation) AS z", f"{verdict} AS verdict"
    )
    return result_df.drop("deviation")


def _aggregate_by_bin(df: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    bin_number = least(grid_step("score", bins) + 1, lit(bins))
    return df.groupBy(*by, bin_number.alias("bin")).agg(
        count("*").alias("n"),
        F.sum("label").alias("positives"),
        F.sum("score").alias("predicted"),
        F.sum(squared_error("score", "label")).alias("squared_error"),
        F.sum(log_loss("score", "label")).alias("loss"),
    )
