"""A table stored as numbered batches, each a Parquet directory that becomes visible once committed.

Write cost depends only on the batch size, and rewriting a batch ID overwrites that batch, so an
interrupted job can resume idempotently. Batches can be read as a log, as upserts, or as snapshots.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope import storage
from lendscope.operators.ordering import latest

# Fan-in for tiered compaction: this many batches merge into a sorted run, this many runs into a larger one, and so on.
RUN_LENGTH = 16


class BatchTable:
    """A table of batches under ``path``. In all methods, ``before`` is an exclusive upper bound on the batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._complete("batch", before)

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write the rows as the given batch and return the persisted data."""
        return storage.write_table(
            rows.select(self.schema.names), f"{self.path}/batch={batch_id}"
        )

    def append(self, rows: DataFrame) -> DataFrame:
        """Write the rows as the next batch. Concurrent writers are not supported."""
        return self.write(max(self.batches(), default=-1) + 1, rows)

    def accumulate(
        self, batch_id: int, changes_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Sum the previous snapshot and ``changes_df`` by key and write this batch. For small aggregate tables."""
        combined_df = self.snapshot(before=batch_id).unionByName(changes_df)
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in self.schema
            if field.name not in keys
        ]
        return self.write(batch_id, combined_df.groupBy(*keys).agg(*sum_exprs))

    def log(self, before: int | None = None) -> DataFrame:
        """Return the rows of all batches."""
        return self._read("batch", self.batches(before)).drop("batch")

    def history(self, before: int) -> DataFrame:
        """Return the rows of :meth:`log`, reading from the largest sorted runs written by :meth:`merge_runs`."""
        run_ends = {}
        for marker in storage.glob_paths(self.spark, f"{self.path}/_runs/*/_SUCCESS"):
            start, end = map(int, marker.split("/")[-2].split("-"))
            run_ends[start] = max(run_ends.get(start, 0), end if end <= before else 0)
        run_paths, next_batch_id = [], 0
        while run_ends.get(next_batch_id):
            run_paths.append(
                f"{self.path}/_runs/{next_batch_id}-{run_ends[next_batch_id]}"
            )
            next_batch_id = run_ends[next_batch_id]
        return self._read_folders(
            [*run_paths, *self._batch_folders(next_batch_id, before)]
        )

    def merge_runs(
        self, before: int, key: str, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write a merged run, sorted by ``key``, for each tier completed by the batches below ``before``.

        ``deduplicate`` may drop superseded rows. Each row is rewritten once per tier, and sorting lets a
        filter on the key skip all but a few row groups per run. The original batches are retained.
        """
        run_length = RUN_LENGTH
        while before and before % run_length == 0:
            first_batch_id, step = before - run_length, run_length // RUN_LENGTH
            run_paths = [
                f"{self.path}/_runs/{start}-{start + step}"
                for start in range(first_batch_id, before, step)
            ]
            has_runs = all(
                storage.exists(self.spark, f"{run_path}/_SUCCESS")
                for run_path in run_paths
            )
            merged_df = deduplicate(
                self._read_folders(
                    run_paths
                    if has_runs
                    else self._batch_folders(first_batch_id, before)
                )
            )
            storage.write_table(
                merged_df.select(self.schema.names).orderBy(key),
                f"{self.path}/_runs/{first_batch_id}-{before}",
            )
            run_length *= RUN_LENGTH

    def snapshot(self, before: int | None = None) -> DataFrame:
        """Return the rows of the latest batch only."""
        return self._read("batch", self.batches(before)[-1:]).drop("batch")

    def current(self, keys: Sequence[str], before: int | None = None) -> DataFrame:
        """Return the latest row per key, applying batches as upserts. Keys must be unique within each batch.

        Only the changes since the first batch, or since the last compaction, are deduplicated.
        """
        batch_ids = self.batches(before)
        compacted_ids = self._complete("compacted", before)[-1:]
        base_df = (
            self._read("compacted", compacted_ids)
            if compacted_ids
            else self._read("batch", batch_ids[:1])
        )
        base_df = base_df.select(self.schema.names)
        pending_ids = [
            batch_id
            for batch_id in batch_ids[1:]
            if not compacted_ids or batch_id > compacted_ids[0]
        ]
        if not pending_ids:
            return base_df
        changes_df = latest(self._read("batch", pending_ids), keys, ["batch"]).select(
            self.schema.names
        )
        return changes_df.unionByName(
            base_df.join(changes_df.select(*keys), list(keys), "left_anti")
        )

    def compact(self, keys: Sequence[str], after: int = 1) -> None:
        """Write the current rows, sorted by key, as the base snapshot for later reads. All batches are retained.

        This is a no-op until at least ``after`` batches have been written since the last compaction.
        """
        last_compacted_id = max(self._complete("compacted"), default=-1)
        pending_ids = [
            batch_id for batch_id in self.batches() if batch_id > last_compacted_id
        ]
        if len(pending_ids) >= after:
            storage.write_table(
                self.current(keys).orderBy(*keys),
                f"{self.path}/compacted={pending_ids[-1]}",
            )

    def _complete(self, kind: str, before: int | None = None) -> list[int]:
        markers = storage.glob_paths(self.spark, f"{self.path}/{kind}=*/_SUCCESS")
        batch_ids = sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _batch_folders(self, first_batch_id: int, before: int) -> list[str]:
        return [
            f"{self.path}/batch={batch_id}"
            for batch_id in self.batches(before)
            if batch_id >= first_batch_id
        ]

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        schema = self.schema.toNullable()
        if not paths:
            return storage.create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _read(self, kind: str, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType(list(self.schema.toNullable().fields)).add(kind, "long")
        if not batch_ids:
            return storage.create_local_df(self.spark, [], schema)
        paths = [f"{self.path}/{kind}={batch_id}" for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
