"""Jobs that fit a calibrator on each model's pre-production scores and apply it to production scores."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lendscope import storage
from lendscope.concurrency import map_concurrently
from lendscope.functions.periods import is_on_or_after
from lendscope.models import MAX_MODELS
from lendscope.operators import calibration
from lendscope.operators.accuracy import probability_quality
from lendscope.operators.scores import latest_scores
from lendscope.plans import inputs
from lendscope.schema import KEY
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.tables import read_table
from lendscope.sources.workspace import Workspace


def calibrate_platt(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate each model with Platt scaling. Models that could not be fitted are listed in the job report."""
    scores_df = read_table(spark, data_dir, "model_scores")
    fits = calibration.fit_platt(
        inputs.calibration_counts(spark, data_dir, scores_df, settings)
    )
    workspace = Workspace(spark, settings.output_dir)
    rows = [(model_id, fit.a, fit.b) for model_id, fit in fits.items()]
    workspace.save_rows("fitted/platt", rows, "model_id bigint, a double, b double")
    models = storage.collect_bounded(
        scores_df.select("model_id").distinct(), MAX_MODELS, "models"
    )
    unfitted_ids = sorted({row.model_id for row in models} - fits.keys())
    workspace.report("calibrate_platt", fitted=sorted(fits), without_fit=unfitted_ids)
    return calibration.apply_platt(_production_scores(scores_df, settings), fits)


def calibrate_isotonic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate each model with isotonic regression on its observed default rates."""
    scores_df = read_table(spark, data_dir, "model_scores")
    curves = calibration.fit_isotonic(
        inputs.calibration_counts(spark, data_dir, scores_df, settings)
    )
    saved_curves = Workspace(spark, settings.output_dir).save("fitted/isotonic", curves)
    return calibration.apply_isotonic(
        _production_scores(scores_df, settings), saved_curves
    )


def calibrate_temperature(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate each model with temperature scaling; a temperature above 1 reduces overconfidence."""
    scores_df = read_table(spark, data_dir, "model_scores")
    temperatures = calibration.fit_temperature(
        inputs.calibration_counts(spark, data_dir, scores_df, settings)
    )
    workspace = Workspace(spark, settings.output_dir)
    workspace.save_rows(
        "fitted/temperature",
        temperatures.items(),
        "model_id bigint, temperature double",
    )
    return calibration.apply_temperature(
        _production_scores(scores_df, settings), temperatures
    )


def compare_calibrations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the raw scores and the three calibration methods on held-out production loans."""
    scores_df = read_table(spark, data_dir, "model_scores")
    counts = inputs.calibration_counts(spark, data_dir, scores_df, settings)
    holdout_df = _production_scores(scores_df, settings).join(
        inputs.outcomes(spark, data_dir), KEY
    )
    eval_df = storage.materialize(holdout_df.select("model_id", KEY, "score", "label"))
    methods = {
        "raw": lambda: eval_df.withColumn("calibrated", col("score")),
        "platt": lambda: calibration.apply_platt(
            eval_df, calibration.fit_platt(counts)
        ),
        "isotonic": lambda: calibration.apply_isotonic(
            eval_df, calibration.fit_isotonic(counts)
        ),
        "temperature": lambda: calibration.apply_temperature(
            eval_df, calibration.fit_temperature(counts)
        ),
    }

    def apply_method(method: str) -> DataFrame:
        return methods[method]().selectExpr(
            "model_id", f"'{method}' AS method", "calibrated AS score", "label"
        )

    calibrated_df = reduce(
        DataFrame.unionByName, map_concurrently(spark, apply_method, methods)
    )
    metrics_df = probability_quality(calibrated_df, ["model_id", "method"])
    return metrics_df.select(
        "model_id",
        "method",
        "n",
        "default_rate",
        "mean_probability",
        "brier",
        "log_loss",
    )


def calibrated_ensemble(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average the Platt-scaled probabilities of all models that scored an application."""
    scores_df = read_table(spark, data_dir, "model_scores")
    fits = calibration.fit_platt(
        inputs.calibration_counts(spark, data_dir, scores_df, settings)
    )
    return (
        calibration.apply_platt(_production_scores(scores_df, settings), fits)
        .groupBy(KEY)
        .agg(
            expr("int(count(*)) AS n_models"),
            expr("avg(calibrated) AS probability"),
            expr("min(calibrated) AS lowest"),
            expr("max(calibrated) AS highest"),
        )
    )


def _production_scores(scores_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the latest production score for each model and application.

    Earlier rows cannot supersede production scores, so they are filtered out before deduplication.
    """
    production_df = scores_df.filter(
        is_on_or_after("scored_ts", settings.production_start)
    )
    return latest_scores(production_df).select("model_id", KEY, "score")
