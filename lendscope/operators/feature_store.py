"""A persisted feature table that applies amendments incrementally, without a full rewrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from lendscope import storage
from lendscope.operators.features import ScoreStatistics, add_features
from lendscope.operators.joins import build_key_range_filter
from lendscope.operators.ordering import latest
from lendscope.schema import LOAN_COLUMNS, TABLE_TYPES, to_ddl, require_columns
from lendscope.sources.batch_table import BatchTable

_KEY = ["application_id"]
_VERSION = ["amended_ts", "amendment_id"]
_AMENDMENT_TYPES = TABLE_TYPES["application_amendments"]


class FeatureStore:
    """Features per application, with the score statistics frozen when the store was created.

    Each row records its source amendment, and withdrawals are kept as tombstones. An amendment is
    applied only if it is newer than the stored row, so merges are idempotent and independent of
    arrival order and batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open a store initialised by :meth:`create`."""
        self.statistics = ScoreStatistics.load(spark, f"{path}/statistics.json")
        empty_df = storage.create_local_df(spark, [], to_ddl(_AMENDMENT_TYPES))
        self._table = BatchTable(
            spark, f"{path}/rows", add_features(empty_df, self.statistics).schema
        )

    @classmethod
    def create(cls, applications: DataFrame, path: str) -> "FeatureStore":
        """Create a store from the unamended applications, skipping the initial load if it already completed."""
        spark = applications.sparkSession
        require_columns(applications.columns, [*_KEY, *LOAN_COLUMNS], "the loan table")
        if not storage.exists(spark, f"{path}/rows/*/_SUCCESS"):
            ScoreStatistics.fit(applications).save(spark, f"{path}/statistics.json")
        store = cls(spark, path)
        if not store._table.batches():
            null_version = {
                name: lit(None).cast(_AMENDMENT_TYPES[name]) for name in _VERSION
            }
            store._store(
                storage.repartition_if_small(applications, *_KEY).withColumns(
                    {**null_version, "withdrawn": lit(False)}
                )
            )
        return store

    def merge(self, amendments: DataFrame) -> int:
        """Apply a batch of upserts and withdrawals, and return the number of applications changed."""
        candidates = self._table.current(_KEY).filter(
            build_key_range_filter(amendments, *_KEY)
        )
        stored_versions = candidates.select(*_KEY, struct(*_VERSION).alias("stored"))
        is_newer = col("stored").isNull() | (struct(*_VERSION) > col("stored"))
        return self._store(
            latest(amendments, _KEY, _VERSION)
            .join(stored_versions, _KEY, "left")
            .filter(is_newer)
        ).count()

    def read(self) -> DataFrame:
        """Return the applications that are not withdrawn, each with its current ``amendment_id``."""
        current = (
            self._table.current(_KEY)
            .filter("NOT withdrawn")
            .drop("amended_ts", "withdrawn")
        )
        return current.select(
            *_KEY, *(name for name in current.columns if name not in _KEY)
        )

    def compact(self, after: int = 1) -> None:
        """Compact the merged batches into one, sorted by application, once there are ``after`` of them."""
        self._table.compact(_KEY, after)

    def _store(self, records: DataFrame) -> DataFrame:
        return self._table.append(add_features(records, self.statistics))
