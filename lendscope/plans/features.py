"""Feature engineering jobs for training, raw file ingestion, inference and the feature store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators.feature_store import FeatureStore
from lendscope.operators.features import ScoreStatistics, add_features
from lendscope.plans import inputs
from lendscope.schema import KEY, LOAN_COLUMNS
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.batch_table import RUN_LENGTH
from lendscope.sources.tables import read_table
from lendscope.sources.workspace import Workspace


def build_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    input_path: str | None = None,
    read_options: Mapping | None = None,
) -> DataFrame:
    """Add the 21 engineered features to every application and clean the result.

    If ``input_path`` is set, read CSV or JSON files from that path instead of the applications table.
    """
    return add_features(
        inputs.load_applications_or_files(
            spark, data_dir, input_path, read_options, [KEY, *LOAN_COLUMNS]
        )
    )


def build_features_from_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    csv_path: str | None = None,
    sep: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Build features from delivered CSV files, or those at ``csv_path``, and write them to ``processed/features``.

    Files with missing input columns and malformed lines are quarantined.
    """
    delivery = inputs.load_delivery(spark, data_dir, csv_path, sep, encoding)
    workspace = Workspace(spark, settings.output_dir)
    loans_df = delivery.loans(complete_files_only=True)
    saved_datasets = workspace.save_all(
        {
            "processed/features": add_features(loans_df),
            "quarantine/loan_files": delivery.incomplete_files(),
            "quarantine/loan_lines": delivery.rejected_lines(),
        }
    )
    return saved_datasets["processed/features"]


def inference_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build features for production applications using credit score statistics saved from the training period."""
    training_df, production_df = inputs.split_by_period(
        inputs.load_applications(spark, data_dir), settings
    )
    stats_path = Workspace(spark, settings.output_dir).path(
        "fitted/score_statistics.json"
    )
    ScoreStatistics.fit(training_df).save(spark, stats_path)
    return add_features(
        production_df.select(KEY, *LOAN_COLUMNS),
        ScoreStatistics.load(spark, stats_path),
    )


def feature_store_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    compact: bool = False,
) -> DataFrame:
    """Create the feature store if it does not exist, upsert the amendments, and return its current rows."""
    store_path = Workspace(spark, settings.output_dir).path("feature_store")
    store = FeatureStore.create(
        inputs.load_applications(spark, data_dir, [KEY, *LOAN_COLUMNS]), store_path
    )
    store.merge(read_table(spark, data_dir, "application_amendments"))
    store.compact(after=1 if compact else RUN_LENGTH)
    return store.read()
