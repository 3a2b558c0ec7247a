"""Index and one-hot encoding of text columns.

A free-text column can have as many distinct values as rows, so the vocabularies stay in a DataFrame that
Spark indexes and joins. They are never collected into a local list.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, lit

from lendscope import storage
from lendscope.operators.joins import look_up_text
from lendscope.operators.ordering import with_row_numbers


@dataclass(frozen=True)
class Vocabularies:
    """A lookup ``table`` from ``feature`` and ``value`` to ``index``, with per-feature cardinalities in ``sizes``."""

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, training_df: DataFrame, features: Sequence[str]) -> "Vocabularies":
        """Index the non-null values from 0 by descending frequency, breaking ties in code point order."""
        counts = (
            training_df.unpivot([], list(features), "feature", "value")
            .filter("value IS NOT NULL")
            .groupBy("feature", "value")
            .count()
        )
        ranked_df = with_row_numbers(counts, ["feature"], [desc("count"), "value"])
        table = storage.materialize(
            ranked_df.selectExpr("feature", "value", "int(position - 1) AS index")
        )
        sizes = dict(
            storage.collect_bounded(
                table.groupBy("feature").count(), len(features), "features"
            )
        )
        return cls(table, {name: sizes.get(name, 0) for name in features})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Vocabularies":
        """Load saved vocabularies from ``folder``."""
        return cls(
            spark.read.parquet(f"{folder}/values"),
            storage.read_json(spark, f"{folder}/sizes.json"),
        )

    def save(self, folder: str) -> None:
        """Save the vocabularies to ``folder`` for encoding new data."""
        storage.write_table(self.table, f"{folder}/values")
        storage.write_json(
            self.table.sparkSession, f"{folder}/sizes.json", dict(self.sizes)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_index``, and a sparse one-hot vector as ``vector_size`` and ``hot_positions``.

        Null and unseen values share the index after the last known one.
        """
        unknown_indices = {f"{name}_index": size for name, size in self.sizes.items()}
        indexed_df = look_up_text(df, self.table, list(self.sizes), "index").fillna(
            unknown_indices
        )
        *offsets, vector_size = accumulate(
            (size + 1 for size in self.sizes.values()), initial=0
        )
        hot_positions = [
            col(index_col) + offset
            for index_col, offset in zip(unknown_indices, offsets, strict=True)
        ]
        vector_cols = lit(vector_size).alias("vector_size"), array(
            *hot_positions
        ).alias("hot_positions")
        return indexed_df.select(*df.columns, *unknown_indices, *vector_cols)
