"""Streaming CSV ingestion driven by file arrival notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull

from lendscope import storage
from lendscope.concurrency import run_concurrently
from lendscope.functions.periods import day_of
from lendscope.operators.joins import build_key_range_filter
from lendscope.schema import INPUTS, LOAN_TYPES, TARGET, to_ddl
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.batch_table import BatchTable
from lendscope.sources.deliveries import Delivery
from lendscope.sources.tables import read_table, stream_table
from lendscope.sources.workspace import Workspace
from lendscope.streaming.runner import build_update_writer, run_until_caught_up

_DAILY_COUNTS = {
    "n_files": "count_if(is_new)",
    "n_accepted": "count_if(status = 'ok')",
    "n_loaded": "sum(IF(status = 'ok', n_records - n_rejected, 0))",
    "n_rejected": "sum(IF(status = 'ok', n_rejected, 0))",
    "n_incomplete": "sum(coalesce(n_incomplete, 0))",
    "n_approved": "sum(coalesce(n_approved, 0))",
}
_SCHEMAS = {
    "streams/ingested_files": "file_id bigint, received_date date, is_missing boolean",
    "streams/ingested_loans": f"file_id bigint, line_no int, {to_ddl(LOAN_TYPES)}",
    "streams/daily_ingest": to_ddl(
        {"received_date": "date", **dict.fromkeys(_DAILY_COUNTS, "bigint")}
    ),
    "quarantine/ingested_files": "file_id bigint, status string, missing_columns string",
    "quarantine/ingested_lines": "file_id bigint, line_no int, reason string, line string",
}


def stream_file_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load each announced file once into ``streams/ingested_loans``, and keep a profile per day.

    Files that are missing, empty or short of a column, and lines that cannot be read, are quarantined. A
    missing file is tried again whenever it is announced again, and counts on the day of its first announcement.
    """
    workspace = Workspace(spark, settings.output_dir)
    seen, loans, daily_counts, rejected_files, rejected_lines = (
        BatchTable(spark, workspace.path(name), schema)
        for name, schema in _SCHEMAS.items()
    )

    def ingest_batch(batch_id: int, notifications: DataFrame) -> None:
        seen.merge_runs(batch_id, "file_id", _deduplicate_files)
        in_key_range = build_key_range_filter(notifications, "file_id")
        files = storage.materialize(
            _get_pending_files(
                notifications,
                _deduplicate_files(seen.history(batch_id).filter(in_key_range)),
            )
        )
        delivery = Delivery(
            files, read_table(spark, data_dir, "loan_file_lines").filter(in_key_range)
        )
        file_summaries = delivery.receipts()
        parsed_loans = delivery.loans(complete_files_only=True)
        file_results = files.join(file_summaries, "file_id")
        run_concurrently(
            spark,
            lambda: seen.write(
                batch_id,
                file_results.withColumn("is_missing", col("status") == "missing"),
            ),
            lambda: loans.write(batch_id, parsed_loans),
            lambda: rejected_files.write(
                batch_id,
                file_results.filter(
                    "status != 'ok' AND (is_new OR status != 'missing')"
                ),
            ),
            lambda: rejected_lines.write(batch_id, delivery.rejected_lines()),
            lambda: daily_counts.accumulate(
                batch_id,
                _aggregate_daily_counts(file_results, parsed_loans),
                ["received_date"],
            ),
        )

    notifications = stream_table(
        spark, data_dir, "loan_files", files_per_batch=settings.files_per_batch
    )
    run_until_caught_up(
        build_update_writer(notifications, ingest_batch),
        workspace,
        "stream_file_ingest",
    )
    return daily_counts.snapshot()


def _deduplicate_files(seen: DataFrame) -> DataFrame:
    return seen.groupBy("file_id", "received_date").agg(
        expr("bool_and(is_missing IS TRUE) AS is_missing")
    )


def _get_pending_files(notifications: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the files in ``notifications`` that are new or whose content was missing on the last attempt."""
    earliest = notifications.groupBy("file_id").agg(
        expr("min(struct(received_ts, sep)) AS first")
    )
    pending = (
        earliest.select("file_id", "first.*")
        .join(seen, "file_id", "left")
        .filter("is_missing IS NOT FALSE")
    )
    received_date = coalesce("received_date", day_of("received_ts")).alias(
        "received_date"
    )
    return pending.select(
        "file_id", "sep", received_date, isnull("is_missing").alias("is_new")
    )


def _aggregate_daily_counts(file_results: DataFrame, loans: DataFrame) -> DataFrame:
    has_null_input = " OR ".join(f"{name} IS NULL" for name in INPUTS)
    counts_by_file = loans.groupBy("file_id").agg(
        expr(f"count_if({has_null_input}) AS n_incomplete"),
        expr(f"count_if({TARGET} = 1) AS n_approved"),
    )
    agg_exprs = [expr(f"{sql} AS {name}") for name, sql in _DAILY_COUNTS.items()]
    return (
        file_results.join(counts_by_file, "file_id", "left")
        .groupBy("received_date")
        .agg(*agg_exprs)
    )
