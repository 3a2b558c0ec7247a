"""Helpers for adding computed or lookup columns to a DataFrame without temporary column name collisions."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendscope import storage
from lendscope.functions.sql import unused_column_name
from lendscope.operators import joins

RESULTS_PER_BATCH = 256


def arrow_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF.

    Values are converted to Python objects one row at a time and results are yielded in small batches, so a task
    keeps little more than one input batch in memory.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = zip(*batch) if isinstance(batch, tuple) else zip(batch)
            for chunk in batched(rows, RESULTS_PER_BATCH):
                yield pa.array(
                    [func(*(value.as_py() for value in row)) for row in chunk],
                    arrow_type,
                )

    # Mark as nondeterministic so the optimizer does not copy the call into filters and evaluate it twice.
    return arrow_udf(process_batches, spark_type).asNondeterministic()


def clean_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(column, lit("")))


def to_utf8_bytes(column: str | Column) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no existing column name starts with."""
    return unused_column_name(*df.columns)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = unused_column_prefix(df)
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def attach(
    df: DataFrame, table: DataFrame, how: str = "left", **keys: Column
) -> DataFrame:
    """Join in the non-key columns of a materialized table. ``keys`` maps its join keys to expressions on ``df``.

    The join is null-safe and tolerates arbitrary key skew in ``df``.
    """
    prefix = unused_column_name(*df.columns, *table.columns)
    aliases = {key: f"{prefix}_{key}" for key in keys}
    keyed = df.withColumns({aliases[key]: expr for key, expr in keys.items()})
    keyed = keyed.drop(*(column for column in table.columns if column not in keys))
    return joins.lookup_join(
        keyed, table.withColumnsRenamed(aliases), list(aliases.values()), how
    ).drop(*aliases.values())


def is_broadcastable(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the measured size of a materialized table is within the broadcast threshold."""
    return storage.get_size_in_bytes(table) <= (max_bytes or joins.BROADCAST_BYTES)


def broadcast_if_small(table: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small materialized table; larger tables use a shuffle join."""
    return broadcast(table) if is_broadcastable(table, max_bytes) else table


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass, avoiding a second job."""
    observation = Observation()
    materialized = storage.materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get
