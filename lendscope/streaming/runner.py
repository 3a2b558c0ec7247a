"""Helpers for running streaming queries over all available input and deduplicating streams."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, first
from pyspark.sql.streaming import DataStreamWriter

from lendscope import storage
from lendscope.sources.workspace import Workspace

# Compact an upsert table after this many batches have been written to it.
COMPACTION_THRESHOLD = 32

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


def run_until_caught_up(
    writer: DataStreamWriter,
    workspace: Workspace,
    name: str,
    *,
    state_grows: bool = False,
) -> None:
    """Run a streaming query from its checkpoint until all available input is processed.

    Set ``state_grows`` to keep unbounded state in RocksDB rather than on the heap. A state store
    already configured on the session takes precedence.
    """
    checkpointed_writer = writer.option(
        "checkpointLocation", workspace.path(f"checkpoints/{name}")
    )
    with _session_defaults(workspace.spark, _ROCKSDB_STATE_CONF if state_grows else {}):
        query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_update_writer(
    stream: DataFrame, write_batch: Callable[[int, DataFrame], object]
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``write_batch`` with each micro-batch's ID and new or updated rows.

    A batch may be replayed after a restart, so ``write_batch`` must be idempotent and overwrite its earlier
    output for that batch ID. Any scratch tables it creates are deleted after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.scratch_scope(batch_df.sparkSession):
            write_batch(batch_id, batch_df)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key in the micro-batch where it first appears. Rows sharing a key are assumed identical.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task, whereas a partial aggregation
    combines them before the shuffle. A key is new if all its rows have the same batch timestamp. Spark
    records that timestamp in the offset log, so a replayed batch sees the same value.
    """
    value_columns = [name for name in stream.columns if name != key]
    aggregated = (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(key)
        .agg(
            expr("min(_batch_time) = max(_batch_time) AS _is_new"),
            *(first(name).alias(name) for name in value_columns),
        )
    )
    return aggregated.filter("_is_new").drop("_is_new")


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys.

    A streaming query copies the session config on startup, so a lock ensures queries start one at a time.
    """
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
