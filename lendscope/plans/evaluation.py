"""Jobs that evaluate the models in the score log against observed loan outcomes.

All jobs operate on cases. A case is a model's latest valid score for a repaid or defaulted loan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendscope import storage
from lendscope.concurrency import run_concurrently
from lendscope.functions import confusion
from lendscope.functions.categories import BANDS
from lendscope.functions.periods import is_before, start_of
from lendscope.operators import accuracy, contests, lift, ranking
from lendscope.operators.scores import count_score_outcomes
from lendscope.operators.sketches import approximate_ranking
from lendscope.plans import inputs
from lendscope.plans.inputs import BY_MODEL
from lendscope.schema import KEY
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.registry import get_lineup
from lendscope.sources.tables import read_table
from lendscope.sources.workspace import Workspace


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    threshold: float = 0.5,
    positive: int = 1,
) -> DataFrame:
    """Compute each model's AUC, Gini, KS and confusion matrix, and record them in the registry.

    The job report includes counts of invalid logged scores and of latest scores without an outcome.
    """
    scores_df, outcomes_df = (
        read_table(spark, data_dir, name) for name in ("model_scores", "loan_outcomes")
    )
    counts_df = storage.materialize(
        count_score_outcomes(scores_df, outcomes_df, positive)
    )
    all_metrics_df = ranking.ranking_metrics_from_counts(
        counts_df.filter(ranking.HAS_CASES_FILTER), BY_MODEL, threshold
    ).withColumns(confusion.metrics("precision", "recall"))
    columns = (
        "model_id",
        "n",
        *confusion.CELLS,
        "precision",
        "recall",
        "auc",
        "gini",
        "ks",
    )
    metrics_df, (invalid_count, missing_outcome_count) = run_concurrently(
        spark,
        lambda: storage.materialize(all_metrics_df.select(*columns)),
        counts_df.selectExpr(
            "zeroifnull(sum(n_invalid))", "zeroifnull(sum(n_unsettled))"
        ).first,
    )
    workspace = Workspace(spark, settings.output_dir)
    workspace.working_registry().record_evaluation(metrics_df)
    workspace.report(
        "evaluate_models",
        invalid_scores=invalid_count,
        scores_without_outcome=missing_outcome_count,
    )
    return metrics_df


def compare_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each pair of models on the loans scored by both."""
    return contests.compare_model_pairs(inputs.load_cases(spark, data_dir))


def switch_champion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the champion with its challengers and promote the best model in a working copy of the registry."""
    versions_df = read_table(spark, data_dir, "model_versions")
    selection = contests.select_champion(
        inputs.load_cases(spark, data_dir), *get_lineup(versions_df)
    )
    registry = Workspace(spark, settings.output_dir).working_registry()
    registry.adopt(versions_df)
    if selection.winner is not None:
        registry.crown(selection.winner, selection.auc)
    return registry.stages_since(versions_df, selection.auc)


def classification_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Evaluate binary predictions using accuracy and metrics that are robust to class imbalance."""
    metric_exprs = confusion.metrics(
        "accuracy", "specificity", "balanced_accuracy", "f1", "mcc", "kappa"
    )
    confusion_df = accuracy.confusion_matrix(
        inputs.load_cases(spark, data_dir), BY_MODEL, threshold
    )
    return confusion_df.withColumns(metric_exprs).select("model_id", "n", *metric_exprs)


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the confusion matrix and derived metrics for thresholds from 0 to 1 in steps of 0.01."""
    confusion_df = accuracy.confusion_on_grid(
        inputs.load_cases(spark, data_dir), BY_MODEL, steps=100
    )
    metric_exprs = confusion.metrics("precision", "recall", "specificity", "f1", "mcc")
    return confusion_df.withColumnRenamed("step", "threshold_pct").withColumns(
        metric_exprs
    )


def probability_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate scores as probabilities using log loss, Brier score and expected calibration error."""
    metrics_df = accuracy.probability_quality(
        inputs.load_cases(spark, data_dir), BY_MODEL
    )
    return metrics_df.select("model_id", "n", "log_loss", "brier", "brier_grade", "ece")


def reliability_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the points of each model's calibration curve."""
    return accuracy.reliability_bins(inputs.load_cases(spark, data_dir), BY_MODEL)


def calibration_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    grade_edges: Sequence[float] = (0.01, 0.02, 0.05, 0.1, 0.2, 0.4),
    confidence: float = 0.99,
) -> DataFrame:
    """Test whether each model's predicted probabilities are consistent with observed defaults per rating grade."""
    return accuracy.backtest_grades(
        inputs.load_cases(spark, data_dir), BY_MODEL, grade_edges, confidence
    )


def auc_confidence(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each model's AUC with a confidence interval, to help assess differences between models."""
    return ranking.auc_interval(
        inputs.load_cases(spark, data_dir), BY_MODEL, confidence
    )


def roc_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model's full ROC curve, with one point per distinct score."""
    return ranking.roc_points(inputs.load_cases(spark, data_dir), BY_MODEL)


def precision_recall_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model's full precision-recall curve, with one point per distinct score."""
    return ranking.precision_recall_points(inputs.load_cases(spark, data_dir), BY_MODEL)


def average_precision(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the area under each precision-recall curve, with the base rate as the random baseline."""
    return ranking.ranking_metrics(
        inputs.load_cases(spark, data_dir), BY_MODEL
    ).selectExpr(
        "model_id", "n", "positives", "positives / n AS base_rate", "average_precision"
    )


def ranking_metrics_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each model's AUC, Gini and KS from sketches, without sorting the cases."""
    return approximate_ranking(inputs.load_cases(spark, data_dir), BY_MODEL)


def ks_separation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each model's threshold of maximum class separation and grade its KS statistic."""
    return ranking.ks_statistic(inputs.load_cases(spark, data_dir), BY_MODEL)


def best_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each model's optimal threshold per criterion: F1, MCC, Youden's index and KS."""
    return ranking.optimal_thresholds(inputs.load_cases(spark, data_dir), BY_MODEL)


def threshold_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune thresholds on loans scored before production and evaluate them on loans scored since."""
    is_pre_production = is_before("scored_ts", settings.production_start).alias(
        "is_earlier"
    )
    cases_df = storage.materialize(
        inputs.load_cases(spark, data_dir).select(
            "model_id", KEY, "score", "label", is_pre_production
        )
    )
    return ranking.backtest_thresholds(
        cases_df.filter("is_earlier"), cases_df.filter("NOT is_earlier"), BY_MODEL
    )


def cost_optimal_threshold(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    bad_loan_costs: Sequence[float] = (2, 5, 10, 20),
    good_refusal_cost: float = 1,
) -> DataFrame:
    """Find the threshold that minimizes the total cost of approving bad loans and rejecting good ones."""
    return ranking.min_cost_thresholds(
        inputs.load_cases(spark, data_dir), BY_MODEL, bad_loan_costs, good_refusal_cost
    )


def decile_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    groups: int = 10,
) -> DataFrame:
    """Return the default rate, lift and capture rate per score decile, where decile 1 is the riskiest."""
    deciles_df = lift.risk_groups(inputs.load_cases(spark, data_dir), BY_MODEL, groups)
    return deciles_df.withColumnRenamed("risk_group", "decile")


def lift_gain_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model's cumulative gain and lift at every percentile, with the random baseline."""
    return lift.gain_by_percent(inputs.load_cases(spark, data_dir), BY_MODEL)


def lift_grades(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    percents: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Grade each model by its lift in the riskiest N percent of cases, for each N in ``percents``."""
    return lift.graded_lift(inputs.load_cases(spark, data_dir), BY_MODEL, percents)


def population_for_capture(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    targets: Sequence[int] = (50, 60, 70, 80, 90, 100),
) -> DataFrame:
    """Return the share of top-ranked cases needed to capture each target percentage of defaults."""
    return lift.cases_to_capture(inputs.load_cases(spark, data_dir), BY_MODEL, targets)


def branch_risk_quartiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the default rate and lift per score quartile to check rank ordering within each branch."""
    group_cols = ["model_id", "branch_id"]
    quartiles_df = lift.risk_groups(
        _cases_with_application(spark, data_dir), group_cols, groups=4
    )
    return quartiles_df.selectExpr(
        *group_cols, "risk_group AS quartile", "n", "positives", "default_rate", "lift"
    )


def segment_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each model by credit score band, age group and credit history length."""
    segment_exprs = {name: band.segment() for name, band in BANDS.items()}
    group_cols = ["model_id", "dimension", "segment"]
    cases_df = (
        _cases_with_application(spark, data_dir)
        .withColumns(segment_exprs)
        .unpivot(
            ["model_id", "score", "label"], list(segment_exprs), "dimension", "segment"
        )
    )
    return ranking.ranking_metrics(cases_df, group_cols).select(
        *group_cols, "n", "positives", "mean_score", "brier", "auc", "ks"
    )


def cohort_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each model by monthly application cohort, including the previous month's AUC for comparison."""
    group_cols = ["model_id", "month_start"]
    cases_df = _cases_with_application(spark, data_dir).withColumn(
        "month_start", start_of("month", "application_ts")
    )
    month_window = "OVER (PARTITION BY model_id ORDER BY month_start)"
    return ranking.ranking_metrics(cases_df, group_cols).selectExpr(
        *group_cols,
        "n",
        "positives / n AS default_rate",
        "mean_score",
        "brier",
        "auc",
        f"IF(lag(month_start) {month_window} = add_months(month_start, -1), lag(auc) {month_window}, NULL) AS previous_auc",
    )


def _cases_with_application(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_cases(spark, data_dir).join(
        inputs.load_applications(spark, data_dir), KEY
    )
