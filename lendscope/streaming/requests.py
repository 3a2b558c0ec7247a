"""Streaming jobs for scoring service requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct, when

from lendscope import storage
from lendscope.functions.periods import day_of
from lendscope.operators.scoring import answer_requests
from lendscope.plans import inputs
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.batch_table import BatchTable
from lendscope.sources.requests import (
    COMPLETE,
    MALFORMED,
    MISSING_FIELDS,
    parse_requests,
)
from lendscope.sources.tables import read_table, stream_table
from lendscope.sources.workspace import Workspace
from lendscope.streaming.runner import (
    build_update_writer,
    run_until_caught_up,
    deduplicate_stream,
)

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"


def score_requests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    model_id: int | None = None,
) -> DataFrame:
    """Score each request once, by default with the latest stored model, and write responses to ``streams/answers``.

    Invalid payloads are also written to ``quarantine/requests`` with the rejection reason and missing fields.
    """
    requests = stream_table(
        spark,
        data_dir,
        "scoring_requests",
        ["request_id", "payload"],
        settings.files_per_batch,
    )
    requests = storage.repartition_if_small(
        requests, source=read_table(spark, data_dir, "scoring_requests", ["payload"])
    )
    model = inputs.load_model(spark, data_dir, settings, model_id)
    if model is None:
        raise LookupError("requests cannot be answered while no model is stored")
    responses = answer_requests(requests, model, settings.refusal_threshold).drop(
        "payload", "missing_fields"
    )
    # Union invalid payloads with the responses after deduplication to keep them out of the state store.
    invalid = parse_requests(requests).selectExpr(
        "request_id", "status AS reason", "missing_fields", "payload"
    )
    invalid = invalid.select(
        inline(when(col("reason") != COMPLETE, array(struct("*"))))
    )
    events = deduplicate_stream(responses, "request_id").unionByName(
        invalid, allowMissingColumns=True
    )

    workspace = Workspace(spark, settings.output_dir)
    response_table = BatchTable(
        spark, workspace.path("streams/answers"), responses.schema
    )
    quarantine_table = BatchTable(
        spark, workspace.path("quarantine/requests"), invalid.schema
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df = storage.materialize(batch_df)
        new_unscored = response_table.write(
            batch_id, batch_df.filter("reason IS NULL")
        ).filter("decision IS NULL")
        invalid_payloads = batch_df.filter("reason IS NOT NULL").dropDuplicates(
            ["request_id"]
        )
        quarantine_table.write(
            batch_id, invalid_payloads.join(new_unscored, "request_id", "left_semi")
        )

    run_until_caught_up(
        build_update_writer(events, write_batch),
        workspace,
        "score_requests",
        state_grows=True,
    )
    return response_table.log().select(
        "request_id", "status", "model_id", "probability", "decision"
    )


def stream_request_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain daily counts of deliveries and of distinct, late and invalid requests in ``streams/request_quality``."""
    requests = stream_table(
        spark, data_dir, "scoring_requests", files_per_batch=settings.files_per_batch
    )
    requests_with_date = requests.withColumn("request_date", day_of("requested_ts"))
    parsed = parse_requests(requests_with_date).selectExpr(
        "request_id",
        "request_date",
        f"received_ts > requested_ts + {LATE_ARRIVAL_THRESHOLD} AS late",
        "status",
    )
    request_counts = deduplicate_stream(parsed, "request_id").selectExpr(
        "request_date",
        "1L AS n_requests",
        "bigint(late) AS n_late",
        *(
            f"bigint(status = '{status}') AS n_{status}"
            for status in (MALFORMED, MISSING_FIELDS, COMPLETE)
        ),
    )
    delivery_counts = requests_with_date.selectExpr(
        "request_date", "1L AS n_deliveries"
    )
    increments = delivery_counts.unionByName(
        request_counts, allowMissingColumns=True
    ).fillna(0)

    workspace = Workspace(spark, settings.output_dir)
    daily_counts = BatchTable(
        spark, workspace.path("streams/request_quality"), increments.schema
    )
    writer = build_update_writer(
        increments,
        lambda batch_id, df: daily_counts.accumulate(batch_id, df, ["request_date"]),
    )
    run_until_caught_up(writer, workspace, "stream_request_quality", state_grows=True)
    return daily_counts.snapshot()
