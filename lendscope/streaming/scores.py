"""Structured Streaming jobs over the model score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from lendscope import storage
from lendscope.functions import confusion
from lendscope.functions.categories import decision
from lendscope.functions.numeric import squared_error
from lendscope.functions.periods import start_of
from lendscope.operators.joins import build_key_range_filter
from lendscope.operators.ordering import latest
from lendscope.operators.scores import (
    LOG_ORDER,
    is_valid_score,
    latest_scores,
    scored_cases,
)
from lendscope.schema import TABLE_TYPES, to_ddl
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.batch_table import BatchTable
from lendscope.sources.tables import stream_table
from lendscope.sources.workspace import Workspace
from lendscope.streaming.runner import (
    COMPACTION_THRESHOLD,
    build_update_writer,
    run_until_caught_up,
)

# Store sums as decimals so that retracting a superseded score leaves no floating-point error.
_EXACT_DECIMAL_TYPE = "decimal(38, 24)"
_MONTHLY_KEYS = ("model_id", "month_start")
_MONTHLY_SUM_TYPES = {
    "model_id": "bigint",
    "month_start": "date",
    **dict.fromkeys(("n", *confusion.CELLS), "bigint"),
    "score_sum": _EXACT_DECIMAL_TYPE,
    "error_sum": _EXACT_DECIMAL_TYPE,
}


def stream_latest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the latest score and decision per model and application in ``streams/latest_scores``.

    The first score is also stored, to show where rescoring changed the decision.
    """
    scores_stream = stream_table(
        spark, data_dir, "model_scores", files_per_batch=settings.files_per_batch
    )
    keys = ["application_id", "model_id"]
    score_struct = struct(*LOG_ORDER, "score")
    latest_decision, first_decision = (
        decision(name, settings.refusal_threshold) for name in ("score", "first_score")
    )
    latest_df = (
        scores_stream.filter(is_valid_score())
        .groupBy(*keys)
        .agg(F.max(score_struct).alias("newest"), F.min(score_struct).alias("oldest"))
        .selectExpr(
            "model_id",
            "application_id",
            "newest.score_id",
            "newest.score",
            "oldest.score AS first_score",
        )
        .withColumns(
            {
                "decision": latest_decision,
                "decision_changed": latest_decision != first_decision,
            }
        )
        .select(
            "model_id",
            "application_id",
            "score_id",
            "score",
            "decision",
            "first_score",
            "decision_changed",
        )
    )
    workspace = Workspace(spark, settings.output_dir)
    table = BatchTable(spark, workspace.path("streams/latest_scores"), latest_df.schema)
    run_until_caught_up(
        build_update_writer(latest_df, table.write),
        workspace,
        "stream_latest_scores",
        state_grows=True,
    )
    table.compact(keys, after=COMPACTION_THRESHOLD)
    return table.current(keys)


def stream_model_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain performance metrics per model and outcome reporting month in ``streams/model_monitor``.

    A score and its outcome can arrive in either order with unbounded delay, so a stream-stream join would
    have to hold every retry of every score in its state. Both sides are persisted to tables instead.
    """
    scores, outcomes = (
        stream_table(spark, data_dir, name, files_per_batch=settings.files_per_batch)
        for name in ("model_scores", "loan_outcomes")
    )
    events = scores.withColumn("is_score", lit(True)).unionByName(
        outcomes.withColumn("is_score", lit(False)), allowMissingColumns=True
    )
    workspace = Workspace(spark, settings.output_dir)
    monitor = _MonthlyPerformanceMonitor(
        spark, workspace.path("streams/model_monitor"), settings.refusal_threshold
    )
    run_until_caught_up(
        build_update_writer(events, monitor.absorb), workspace, "stream_model_monitor"
    )
    return monitor.performance()


def _get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome per application, since outcomes can be redelivered or corrected."""
    return latest(outcomes, ["application_id"], ["reported_ts"])


class _MonthlyPerformanceMonitor:
    """Maintains monthly aggregates incrementally, recomputing only the applications in each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, threshold: float):
        self.threshold = threshold
        self.scores = BatchTable(
            spark, f"{folder}/scores", to_ddl(TABLE_TYPES["model_scores"])
        )
        self.outcomes = BatchTable(
            spark, f"{folder}/outcomes", to_ddl(TABLE_TYPES["loan_outcomes"])
        )
        self.months = BatchTable(spark, f"{folder}/months", to_ddl(_MONTHLY_SUM_TYPES))

    def absorb(self, batch_id: int, events: DataFrame) -> None:
        """Apply a micro-batch: add the affected applications' new contributions and retract their previous ones."""
        scores = self.scores.write(
            batch_id,
            latest_scores(events.filter("is_score").select(self.scores.schema.names)),
        )
        outcomes = self.outcomes.write(batch_id, events.filter("NOT is_score"))
        if not self.months.batches(before=batch_id):
            self.months.accumulate(
                batch_id, self._sums(scores, outcomes), _MONTHLY_KEYS
            )
            return
        self.scores.merge_runs(batch_id, "application_id", latest_scores)
        self.outcomes.merge_runs(batch_id, "application_id", _get_latest_outcomes)
        affected_ids = scores.select("application_id").union(
            outcomes.select("application_id")
        )
        key_range_filter = build_key_range_filter(affected_ids, "application_id")
        old_scores, old_outcomes = (
            storage.materialize(
                table.history(batch_id)
                .filter(key_range_filter)
                .join(affected_ids, "application_id", "left_semi")
            )
            for table in (self.scores, self.outcomes)
        )
        updated_sums = self._sums(
            old_scores.unionByName(scores), old_outcomes.unionByName(outcomes)
        )
        retractions = self._sums(old_scores, old_outcomes).withColumns(
            {
                name: -col(name)
                for name in _MONTHLY_SUM_TYPES
                if name not in _MONTHLY_KEYS
            }
        )
        self.months.accumulate(
            batch_id, updated_sums.unionByName(retractions), _MONTHLY_KEYS
        )

    def performance(self) -> DataFrame:
        return (
            self.months.snapshot()
            .filter("n > 0")
            .selectExpr(
                *_MONTHLY_KEYS,
                "n",
                *confusion.CELLS,
                "double(score_sum) / n AS mean_score",
                "double(error_sum) / n AS brier",
            )
        )

    def _sums(self, scores: DataFrame, outcomes: DataFrame) -> DataFrame:
        return (
            scored_cases(scores, _get_latest_outcomes(outcomes))
            .groupBy("model_id", start_of("month", "reported_ts").alias("month_start"))
            .agg(
                count("*").alias("n"),
                *confusion.confusion_count_aggs(self.threshold),
                F.sum(col("score").cast(_EXACT_DECIMAL_TYPE)).alias("score_sum"),
                F.sum(squared_error("score", "label").cast(_EXACT_DECIMAL_TYPE)).alias(
                    "error_sum"
                ),
            )
        )
