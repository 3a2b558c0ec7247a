"""Jobs that detect drift between training and production data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lendscope import storage
from lendscope.functions.histograms import ks_drift_band
from lendscope.functions.periods import is_before, is_on_or_after, start_of
from lendscope.operators import baselines, drift, trends
from lendscope.operators.features import NUMERIC_FEATURES, ScoreStatistics, add_features
from lendscope.operators.scores import latest_scores
from lendscope.operators.sketches import approximate_ks
from lendscope.plans import inputs
from lendscope.schema import INPUTS, KEY, NUMERIC_INPUTS, TARGET, TEXT_INPUTS
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.tables import read_table
from lendscope.sources.workspace import Workspace

_COUNT_COLUMNS = ("n_expected", "n_actual")
_DRIFT_METRICS = ("psi", "ks", "hellinger")


def drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each numeric loan column's drift since training with PSI, KS and Hellinger distance."""
    report = drift.drift_report(
        *_load_periods(spark, data_dir, settings),
        [*NUMERIC_INPUTS, TARGET],
        bins=settings.bins,
    )
    return report.select("feature", *_COUNT_COLUMNS, *_DRIFT_METRICS)


def drift_report_shared_bins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift on bins shared by both periods, which also detects location shifts and out-of-range values."""
    period_dfs = _load_periods(spark, data_dir, settings)
    report = drift.drift_report(
        *period_dfs, NUMERIC_INPUTS, bins=settings.bins, shared_bins=True
    )
    return report.select("feature", "n_outside", "psi", "hellinger")


def drift_report_any_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    table: str = "lineitem",
    timestamp: str = "l_shipdate",
    cutoff: str = "1998-04-01",
    features: Sequence[str] | None = (
        "l_quantity",
        "l_extendedprice",
        "l_discount",
        "l_tax",
    ),
    bins: int = 20,
) -> DataFrame:
    """Compare any table's rows before the ``cutoff`` date with those on or after it. Defaults to ``lineitem``."""
    df = read_table(spark, data_dir, table)
    cutoff_date = date.fromisoformat(cutoff)
    expected_df = df.filter(is_before(timestamp, cutoff_date))
    actual_df = df.filter(is_on_or_after(timestamp, cutoff_date))
    return drift.drift_report(expected_df, actual_df, features, bins=bins).select(
        "feature", *_COUNT_COLUMNS, *_DRIFT_METRICS
    )


def drift_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the training period's quantile bins and shares, so later drift checks do not need the training rows."""
    baseline = baselines.fit_baseline(
        _load_periods(spark, data_dir, settings)[0], NUMERIC_INPUTS, settings.bins
    )
    return baselines.baseline_bins(
        Workspace(spark, settings.output_dir).save("fitted/drift_baseline", baseline)
    )


def psi_bin_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each input's PSI by bin, and count the values outside the training range."""
    return drift.psi_by_bin(
        *_load_periods(spark, data_dir, settings), NUMERIC_INPUTS, bins=settings.bins
    )


def feature_drift_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the engineered features whose PSI or KS statistic exceeds its alert threshold."""
    loans = inputs.load_applications(spark, data_dir)
    period_dfs = inputs.split_by_period(
        add_features(
            storage.repartition_if_small(loans, KEY), ScoreStatistics.fit(loans)
        ),
        settings,
    )
    report = _with_alerts(
        drift.drift_report(*period_dfs, NUMERIC_FEATURES, bins=settings.bins), settings
    )
    return report.select(
        "feature",
        "psi",
        "ks",
        "psi_alert",
        "ks_alert",
        ks_drift_band("ks").alias("ks_band"),
    )


def split_drift_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check for drift between the train and test sets of the stratified split."""
    split = inputs.approval_split(inputs.load_applications(spark, data_dir), settings)
    report = drift.drift_report(
        split.train, split.test, NUMERIC_INPUTS, bins=settings.bins, keep_one_sided=True
    )
    return report.selectExpr(
        "feature", "n_expected + n_actual AS n_values", *_COUNT_COLUMNS, *_DRIFT_METRICS
    )


def categorical_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift in the category frequencies of the text inputs and the target."""
    return _with_alerts(
        drift.category_drift(
            *_load_periods(spark, data_dir, settings), [*TEXT_INPUTS, TARGET]
        ),
        settings,
    )


def monthly_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each production month with the training period and with the previous month."""
    loans = inputs.load_applications(spark, data_dir)
    start = settings.production_start
    report = trends.drift_by_month(
        loans, NUMERIC_INPUTS, "application_ts", start, bins=settings.bins
    )
    return report.select(
        "month_start", "feature", "n_actual", "psi", "ks", "ks_previous"
    )


def missing_value_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    min_change: float = 0.01,
    min_z: float = 3.0,
) -> DataFrame:
    """Flag the months in which an input's missing rate differs from the training period's.

    An ``alert`` requires the absolute change to exceed both ``min_change`` and ``min_z`` standard errors.
    This avoids alerting on noise in low-volume months or on negligible differences in high-volume ones.
    """
    loans = inputs.load_applications(spark, data_dir)
    report = trends.missing_by_month(
        loans, INPUTS, "application_ts", settings.production_start
    )
    exceeds_min_change = expr("abs(missing_share - expected_share)") > min_change
    return report.withColumn("alert", exceeds_min_change & (F.abs("z") > min_z))


def branch_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each branch's production applications with its own training-period applications."""
    period_dfs = _load_periods(spark, data_dir, settings)
    report = drift.drift_report(
        *period_dfs, NUMERIC_INPUTS, bins=settings.bins, by=["branch_id"]
    )
    return report.select("branch_id", "feature", *_COUNT_COLUMNS, "psi", "ks")


def score_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each model's scores in every production month with its pre-production scores."""
    scores_df = read_table(spark, data_dir, "model_scores")
    start = settings.production_start
    monthly_df = latest_scores(
        scores_df.withColumn("scored_month", start_of("month", "scored_ts")),
        ["scored_month"],
    )
    months = trends.months_since(scores_df, "scored_ts", start)
    report = trends.drift_by_month(
        monthly_df,
        ["score"],
        "scored_ts",
        start,
        months=months,
        bins=settings.bins,
        by=inputs.BY_MODEL,
    )
    return _with_alerts(
        report.select("model_id", "month_start", *_COUNT_COLUMNS, "psi", "ks"), settings
    )


def ks_drift_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the numeric inputs for drift in a single scan, using an approximate KS statistic."""
    return _with_alerts(
        approximate_ks(*_load_periods(spark, data_dir, settings), NUMERIC_INPUTS),
        settings,
    )


def _load_periods(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    return inputs.split_by_period(inputs.load_applications(spark, data_dir), settings)


def _with_alerts(report: DataFrame, settings: Settings) -> DataFrame:
    return drift.with_alerts(report, settings.psi_threshold, settings.ks_threshold)
