"""Jobs that compute credit decisions, pricing and expected loss from the probability of default (PD)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from lendscope.functions.categories import BANDS, purpose_segment
from lendscope.operators import calibration, decisions
from lendscope.operators.exposure import roll_up_losses, compute_expected_losses
from lendscope.operators.ordering import top_n_per_group
from lendscope.operators.scores import latest_scores
from lendscope.plans import inputs
from lendscope.schema import KEY
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.tables import read_table


def credit_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the refusal threshold to the champion's latest valid score for each application."""
    scores = latest_scores(_load_champion_scores(spark, data_dir))
    return decisions.decide_applications(
        inputs.load_applications(spark, data_dir, [KEY]),
        scores,
        settings.refusal_threshold,
    )


def decision_swap_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count applications and defaults in the swap sets between the champion and each challenger."""
    scores = inputs.load_latest_scores(spark, data_dir)
    outcomes = inputs.outcomes(spark, data_dir)
    champion, challengers = inputs.load_current_lineup(spark, data_dir)
    return decisions.swap_sets(
        scores, outcomes, champion, challengers, settings.refusal_threshold
    )


def decision_bias_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each model's approval rate and non-defaulter refusal rate across gender and age groups."""
    return decisions.bias_audit(
        inputs.load_latest_scores(spark, data_dir),
        inputs.load_applications(spark, data_dir),
        inputs.outcomes(spark, data_dir),
        settings.refusal_threshold,
    )


def risk_based_pricing(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    policy: Mapping[str, float] | None = None
) -> DataFrame:
    """Compute an interest rate from the calibrated PD of each application the champion approves.

    ``policy`` overrides fields of :class:`lendscope.operators.decisions.PricingPolicy`. If the champion
    has no calibration, pricing falls back to the raw PD and ``is_calibrated`` is false.
    """
    approved_df = _approved_applications_with_pd(
        spark, data_dir, settings, ["loan_amnt", "loan_int_rate"]
    )
    return decisions.price_loans(
        approved_df, decisions.PricingPolicy(**policy or {})
    ).drop("loan_amnt", "loan_int_rate")


def pricing_by_purpose(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price approved applications using the per-purpose costs and loss rates in ``pricing_terms``."""
    required_columns = ["loan_amnt", "loan_int_rate", "loan_intent"]
    approved_df = _approved_applications_with_pd(
        spark, data_dir, settings, required_columns
    )
    return decisions.price_by_purpose(
        approved_df, read_table(spark, data_dir, "pricing_terms")
    ).drop(*required_columns)


def expected_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute expected loss per open loan and reporting date, using the champion's PD as of that date."""
    losses_df = compute_expected_losses(
        read_table(spark, data_dir, "loan_exposures"),
        _load_champion_scores(spark, data_dir),
    )
    return losses_df.select(KEY, "as_of_date", "pd", "expected_loss")


def expected_loss_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum exposure and expected loss per reporting date, score band and purpose, with subtotals."""
    losses_df = compute_expected_losses(
        read_table(spark, data_dir, "loan_exposures"),
        _load_champion_scores(spark, data_dir),
    )
    segments = {
        "credit_score_band": BANDS["credit_score_band"].segment(),
        "purpose": purpose_segment(),
    }
    segmented_df = losses_df.join(
        inputs.load_applications(spark, data_dir), KEY, "left"
    ).withColumns(segments)
    return roll_up_losses(segmented_df, list(segments))


def calibrated_expected_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute portfolio expected loss per production reporting date, before and after calibration."""
    champion_log = _load_champion_scores(spark, data_dir)
    calibrated_pd = _calibrated_pd(spark, data_dir, champion_log, settings)
    exposures = read_table(spark, data_dir, "loan_exposures")
    losses_df = compute_expected_losses(
        exposures.filter(col("as_of_date") >= settings.production_start), champion_log
    )
    return (
        losses_df.filter("expected_loss IS NOT NULL")
        .groupBy("as_of_date")
        .agg(
            count("*").alias("n_valued"),
            F.sum("expected_loss").alias("raw_loss"),
            F.sum(calibrated_pd * col("lgd") * col("ead")).alias("calibrated_loss"),
        )
    )


def collection_priorities(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    loans_per_branch: int = 10
) -> DataFrame:
    """Return the top loans per branch by expected loss on the latest reporting date."""
    exposures = read_table(spark, data_dir, "loan_exposures")
    latest_date = exposures.agg(F.max("as_of_date")).first()[0]
    losses_df = compute_expected_losses(
        exposures.filter(col("as_of_date") == latest_date),
        _load_champion_scores(spark, data_dir),
    )
    at_risk_df = losses_df.filter("expected_loss > 0").join(
        inputs.load_applications(spark, data_dir, [KEY, "branch_id"]), KEY
    )
    top_loans_df = top_n_per_group(
        at_risk_df,
        ["branch_id"],
        [desc("expected_loss"), KEY],
        loans_per_branch,
        "priority",
    )
    return top_loans_df.select("branch_id", "priority", KEY, "pd", "expected_loss")


def _load_champion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_model_scores(
        spark, data_dir, inputs.load_current_lineup(spark, data_dir).champion
    )


def _approved_applications_with_pd(
    spark: SparkSession, data_dir: str, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` plus the raw and calibrated PD for applications the champion approves."""
    champion_log = _load_champion_scores(spark, data_dir)
    calibrated_pd = _calibrated_pd(spark, data_dir, champion_log, settings)
    approved_df = latest_scores(champion_log).filter(
        col("score") < settings.refusal_threshold
    )
    loans = inputs.load_applications(spark, data_dir, [KEY, *columns])
    return loans.join(approved_df.selectExpr(KEY, "score AS pd"), KEY).withColumns(
        {
            "calibrated_pd": coalesce(calibrated_pd, "pd"),
            "is_calibrated": calibrated_pd.isNotNull(),
        }
    )


def _calibrated_pd(
    spark: SparkSession, data_dir: str, champion_log: DataFrame, settings: Settings
) -> Column:
    """Fit Platt scaling for the champion and return the calibrated ``pd``, or a null column if there is no fit."""
    fits = calibration.fit_platt(
        inputs.calibration_counts(spark, data_dir, champion_log, settings)
    )
    fit = next(iter(fits.values()), None)
    return (
        calibration.calibrate_with_sigmoid("pd", fit.a, fit.b)
        if fit
        else lit(None).cast("double")
    )
