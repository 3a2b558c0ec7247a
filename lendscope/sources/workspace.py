"""Job output directory for datasets, quarantined input, fitted parameters and reports."""

import logging
import posixpath
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendscope import storage
from lendscope.concurrency import map_concurrently
from lendscope.sources.registry import ModelRegistry

log = logging.getLogger(__name__)


class Workspace:
    """A job output directory. ``root`` defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or storage.new_scratch_path(spark, "run")

    def path(self, name: str) -> str:
        """Resolve a relative name such as ``processed/train`` against the root, rejecting path traversal."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(
                f"{name!r} does not name anything inside the output folder"
            )
        return posixpath.join(self.root, name)

    def has_table(self, name: str) -> bool:
        """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
        return storage.exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write or overwrite a table and return a DataFrame backed by the written files."""
        return storage.write_table(df, self.path(name))

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save multiple tables concurrently."""
        saved = map_concurrently(
            self.spark, lambda name: self.save(name, tables[name]), tables
        )
        return dict(zip(tables, saved, strict=True))

    def save_rows(self, name: str, rows: Iterable[Sequence], schema: str) -> DataFrame:
        """Save a small set of local rows as a single-file table."""
        return self.save(
            name, storage.create_local_df(self.spark, rows, schema).coalesce(1)
        )

    def load(self, name: str) -> DataFrame:
        """Read a saved table."""
        return self.spark.read.parquet(self.path(name))

    def registry(self) -> ModelRegistry:
        """Return the registry of models trained in this workspace."""
        return ModelRegistry(self.spark, self.path("registry"))

    def working_registry(self) -> ModelRegistry:
        """Return the working copy of the input tables' registry, whose model IDs the score log references."""
        return ModelRegistry(self.spark, self.path("working_registry"))

    def report(self, job: str, **metrics) -> None:
        """Log a job's metrics and write them to ``reports/<job>.json``."""
        log.info(
            "%s: %s",
            job,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        storage.write_json(self.spark, self.path(f"reports/{job}.json"), metrics)
