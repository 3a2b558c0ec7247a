"""Ranking metrics for scored cases: ROC and precision-recall curves, AUC and optimal thresholds.

Cases have a ``score`` and a binary ``label``; ``by`` lists the grouping columns. All results are exact
and are derived from the confusion matrix at every distinct score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from lendscope import storage
from lendscope.functions import confusion
from lendscope.functions.numeric import LOG_LOSS_FLOOR, critical_z, sigmoid
from lendscope.functions.sql import double, widen_count
from lendscope.operators.joins import lookup_join
from lendscope.operators.ordering import with_running_totals

# Exclusive lower bound of each KS grade; anything else is graded weak.
KS_GRADES = {"exceptional": 0.75, "excellent": 0.6, "good": 0.4}
CRITERIA = ("f1", "mcc", "youden", "ks")

HAS_CASES_FILTER = (
    "NOT isnan(score) AND score IS NOT NULL AND positives + negatives > 0"
)
_HAS_BOTH_CLASSES = "tp + fn > 0 AND fp + tn > 0"


def count_scores(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize the counts of ``positives`` and ``negatives`` per group and distinct score."""
    counts = cases.groupBy(*by, "score").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    # Filter after materializing so Spark does not evaluate an expensive score expression twice.
    return storage.materialize(counts).filter(HAS_CASES_FILTER)


def confusion_by_threshold(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each distinct score's class counts and the confusion matrix using it as an inclusive threshold."""
    return _confusion_from_counts(count_scores(cases, by), by)


def _confusion_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    totals = with_running_totals(
        counts, by, "score", ["positives", "negatives"], descending=True
    )
    return totals.selectExpr(
        *by,
        "score AS threshold",
        "positives",
        "negatives",
        "cum_positives AS tp",
        "cum_negatives AS fp",
        "total_positives - cum_positives AS fn",
        "total_negatives - cum_negatives AS tn",
    )


def ranking_metrics(
    cases: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    *,
    in_log_odds: bool = False,
) -> DataFrame:
    """Return one row per group with evaluation metrics and the confusion matrix at the probability ``threshold``.

    The columns are ``n``, ``positives``, ``mean_score``, ``brier``, ``log_loss``, ``auc`` (ties count
    half), ``gini``, ``ks``, ``average_precision`` (not interpolated), ``tp``, ``fp``, ``fn`` and ``tn``.
    Spark prunes any that the caller does not use. With ``in_log_odds``, the raw scores are ranked
    directly, because converting them to probabilities first would round close values into ties.
    """
    return ranking_metrics_from_counts(
        count_scores(cases, by), by, threshold, in_log_odds=in_log_odds
    )


def ranking_metrics_from_counts(
    counts: DataFrame, by: Sequence[str], threshold: float, *, in_log_odds: bool = False
) -> DataFrame:
    """Compute :func:`ranking_metrics` from materialized counts with the schema of :func:`count_scores`."""
    probability = sigmoid(col("threshold")) if in_log_odds else col("threshold")
    aliases = {"p": probability, "pos": col("positives"), "neg": col("negatives")}
    confusion_df = _confusion_from_counts(counts, by).withColumns(aliases)
    pair_count = "double(sum(pos)) * sum(neg)"
    is_flagged = f"p >= {double(threshold)}"
    metric_exprs = {
        "n": "sum(pos + neg)",
        "positives": "sum(pos)",
        "mean_score": "sum(p * (pos + neg)) / sum(pos + neg)",
        "brier": "sum(pos * (1 - p) * (1 - p) + neg * p * p) / sum(pos + neg)",
        "log_loss": f"-sum(pos * {_clipped_log_sql('p')} + neg * {_clipped_log_sql('1 - p')}) / sum(pos + neg)",
        "auc": f"try_divide(double(sum({widen_count('neg')} * {widen_count('2 * tp - pos')})), 2 * {pair_count})",
        "ks": f"try_divide(max(abs(double(tp) * tn - double(fp) * fn)), {pair_count})",
        "average_precision": "try_divide(sum(pos * (tp / (tp + fp))), sum(pos))",
        "tp": f"sum(IF({is_flagged}, pos, 0))",
        "fp": f"sum(IF({is_flagged}, neg, 0))",
        "fn": f"sum(IF({is_flagged}, 0, pos))",
        "tn": f"sum(IF({is_flagged}, 0, neg))",
    }
    metrics_df = confusion_df.groupBy(*by).agg(
        *(expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )
    return metrics_df.withColumn("gini", expr("2 * auc - 1"))


def auc_interval(
    cases: DataFrame, by: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Return the ``auc``, its ``standard_error`` and the confidence bounds ``low`` and ``high`` per group.

    Groups need at least two cases of each class. The variance follows DeLong et al. (1988). It requires
    only the fraction of the other class that each case outranks, which the per-threshold confusion
    matrices provide, so no pairwise comparison is needed.
    """
    placements = confusion_by_threshold(cases, by).selectExpr(
        *by,
        "positives AS pos",
        "negatives AS neg",
        "try_divide(tn + negatives / 2, fp + tn) AS below",
        "try_divide(tp - positives / 2, tp + fn) AS above",
    )
    moments = placements.groupBy(*by).agg(
        expr("sum(pos) AS positives"),
        expr("sum(neg) AS negatives"),
        expr("try_divide(sum(pos * below), sum(pos)) AS auc"),
        expr("try_divide(sum(pos * below * below), sum(pos)) AS positive_square"),
        expr("try_divide(sum(neg * above * above), sum(neg)) AS negative_square"),
    )
    variance = "(positive_square - auc * auc) / (positives - 1) + (negative_square - auc * auc) / (negatives - 1)"
    std_error = f"sqrt(greatest({variance}, 0D))"
    z = double(critical_z(confidence))
    return moments.filter("positives > 1 AND negatives > 1").selectExpr(
        *by,
        "positives + negatives AS n",
        "positives",
        "auc",
        f"{std_error} AS standard_error",
        f"greatest(auc - {z} * {std_error}, 0D) AS low",
        f"least(auc + {z} * {std_error}, 1D) AS high",
    )


def roc_points(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return true and false positive counts and rates at every distinct score."""
    rates = confusion.metrics("tpr", "fpr")
    return (
        confusion_by_threshold(cases, by)
        .withColumns(rates)
        .select(*by, "threshold", "tp", "fp", *rates)
    )


def precision_recall_points(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the predicted positive count, precision, recall and F1 at every distinct score."""
    metric_exprs = {
        "n_flagged": expr("tp + fp"),
        **confusion.metrics("precision", "recall", "f1"),
    }
    return (
        confusion_by_threshold(cases, by)
        .withColumns(metric_exprs)
        .select(*by, "threshold", *metric_exprs)
    )


def ks_statistic(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the KS statistic (largest TPR-FPR gap), its threshold and its grade for groups with both classes."""
    ks_df = optimal_thresholds(cases, by, ["ks"]).withColumnRenamed("best_value", "ks")
    grade_clauses = " ".join(
        f"WHEN ks > {double(bound)} THEN '{grade}'"
        for grade, bound in KS_GRADES.items()
    )
    return ks_df.withColumns(confusion.metrics("tpr", "fpr")).selectExpr(
        *by,
        "ks",
        "threshold",
        "tpr",
        "fpr",
        f"CASE {grade_clauses} ELSE 'weak' END AS grade",
    )


def optimal_thresholds(
    cases: DataFrame, by: Sequence[str] = (), criteria: Sequence[str] = CRITERIA
) -> DataFrame:
    """Return the threshold that maximises each criterion (highest on a tie) for groups with both classes."""
    sort_keys = {
        "f1": confusion.metric("f1"),
        "mcc": confusion.mcc_sort_key(),
        "youden": expr(confusion.DETERMINANT),
        "ks": expr(f"abs({confusion.DETERMINANT})"),
    }
    confusion_df = confusion_by_threshold(cases, by).filter(_HAS_BOTH_CLASSES)
    best_df = _select_best_thresholds(
        confusion_df, by, "criterion", {name: sort_keys[name] for name in criteria}
    )
    result_df = best_df.select(
        *by,
        "criterion",
        "threshold",
        _criterion_value().alias("best_value"),
        *confusion.CELLS,
    )
    return result_df.filter("best_value IS NOT NULL")


def backtest_thresholds(
    tuning_df: DataFrame, holdout_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Tune each criterion's threshold on earlier cases and evaluate it on a later holdout set.

    ``tuned_value`` is measured on ``tuning_df``; ``later_value`` and the confusion matrix on ``holdout_df``.
    """
    tuned = storage.materialize(
        optimal_thresholds(tuning_df, by).selectExpr(
            *by, "criterion", "threshold", "best_value AS tuned_value"
        )
    )
    matrices = (
        lookup_join(holdout_df, tuned, by)
        .groupBy(*tuned.columns)
        .agg(*confusion.confusion_count_aggs("threshold"))
    )
    return matrices.select(
        *tuned.columns, _criterion_value().alias("later_value"), *confusion.CELLS
    )


def min_cost_thresholds(
    cases: DataFrame,
    by: Sequence[str],
    bad_loan_costs: Sequence[float],
    good_refusal_cost: float = 1,
) -> DataFrame:
    """Return the refusal threshold that minimises total cost for each value in ``bad_loan_costs``.

    A null threshold means approving everyone. Ties prefer the null threshold, then the highest one.
    """
    savings = {
        cost: cost * col("tp") - good_refusal_cost * col("fp")
        for cost in bad_loan_costs
    }
    best_df = _select_best_thresholds(
        confusion_by_threshold(cases, by), by, "bad_loan_cost", savings
    )
    reduces_cost = col("bad_loan_cost") * col("tp") > good_refusal_cost * col("fp")
    result_df = best_df.select(
        *by,
        "bad_loan_cost",
        when(reduces_cost, col("threshold")).alias("threshold"),
        when(reduces_cost, col("fn")).otherwise(expr("tp + fn")).alias("bad_approved"),
        when(reduces_cost, col("fp")).otherwise(0).alias("good_refused"),
    )
    total_cost = expr("bad_loan_cost * bad_approved") + good_refusal_cost * col(
        "good_refused"
    )
    return result_df.withColumn("total_cost", total_cost)


def _criterion_value() -> Column:
    """Compute the metric named by each row's ``criterion`` from its confusion matrix."""
    return coalesce(
        *(when(col("criterion") == name, confusion.metric(name)) for name in CRITERIA)
    )


def _clipped_log_sql(likelihood: str) -> str:
    return f"ln(greatest({likelihood}, {double(LOG_LOSS_FLOOR)}))"


def _select_best_thresholds(
    df: DataFrame, by: Sequence[str], key_col: str, objectives: dict[object, Column]
) -> DataFrame:
    """Select the threshold and confusion matrix that maximise each objective, in a single aggregation."""
    candidate = struct("threshold", *confusion.CELLS)
    argmax_exprs = [
        struct(
            lit(key).alias(key_col),
            max_by(candidate, struct(objective, "threshold")).alias("rung"),
        )
        for key, objective in objectives.items()
    ]
    best_df = df.groupBy(*by).agg(array(*argmax_exprs).alias("winners"))
    return (
        best_df.select(*by, inline("winners"))
        .filter("rung IS NOT NULL")
        .select(*by, key_col, "rung.*")
    )
