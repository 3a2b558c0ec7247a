"""Streaming jobs for loan applications."""

from pyspark.sql import DataFrame, SparkSession

from lendscope import storage
from lendscope.functions.periods import start_of
from lendscope.operators import baselines, drift
from lendscope.operators.features import ScoreStatistics, add_features
from lendscope.plans import inputs
from lendscope.schema import KEY, LOAN_COLUMNS, NUMERIC_INPUTS
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.batch_table import BatchTable
from lendscope.sources.tables import stream_table
from lendscope.sources.workspace import Workspace
from lendscope.streaming.runner import (
    COMPACTION_THRESHOLD,
    build_update_writer,
    run_until_caught_up,
)


def stream_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add features to incoming applications and append them to the ``streams/features`` table.

    Score statistics are fitted on the training period during the first run and reused in later runs.
    """
    columns = [KEY, *LOAN_COLUMNS]
    applications = stream_table(
        spark, data_dir, "loan_applications", columns, settings.files_per_batch
    )
    workspace = Workspace(spark, settings.output_dir)
    stats_path = workspace.path("streams/score_statistics.json")
    if not storage.json_exists(spark, stats_path):
        ScoreStatistics.fit(_load_training_period(spark, data_dir, settings)).save(
            spark, stats_path
        )

    enriched = add_features(applications, ScoreStatistics.load(spark, stats_path))
    output_path = workspace.path("streams/features")
    run_until_caught_up(
        enriched.writeStream.format("parquet").option("path", output_path),
        workspace,
        "stream_features",
    )
    return spark.read.schema(enriched.schema).parquet(output_path)


def stream_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the PSI for each production week and input feature into ``streams/weekly_drift``.

    The baseline is fitted during the first run and reused in later runs. The state holds only a few
    counters per week and feature, so a late row just updates the week it belongs to.
    """
    applications = stream_table(
        spark, data_dir, "loan_applications", files_per_batch=settings.files_per_batch
    )
    workspace = Workspace(spark, settings.output_dir)
    if workspace.has_table("streams/drift_baseline"):
        baseline = workspace.load("streams/drift_baseline")
    else:
        fitted = baselines.fit_baseline(
            _load_training_period(spark, data_dir, settings),
            NUMERIC_INPUTS,
            settings.bins,
        )
        baseline = workspace.save("streams/drift_baseline", fitted)

    production = inputs.split_by_period(applications, settings)[1].withColumn(
        "week_start", start_of("week", "application_ts")
    )
    weekly_psi = baselines.psi_against_baseline(
        production, baseline, NUMERIC_INPUTS, ["week_start"]
    )
    psi_with_alerts = drift.with_alerts(
        weekly_psi, settings.psi_threshold, settings.ks_threshold
    )
    table = BatchTable(
        spark, workspace.path("streams/weekly_drift"), psi_with_alerts.schema
    )
    run_until_caught_up(
        build_update_writer(psi_with_alerts, table.write), workspace, "stream_drift"
    )
    keys = ["week_start", "feature"]
    table.compact(keys, after=COMPACTION_THRESHOLD)
    return table.current(keys)


def _load_training_period(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return inputs.split_by_period(inputs.load_applications(spark, data_dir), settings)[
        0
    ]
