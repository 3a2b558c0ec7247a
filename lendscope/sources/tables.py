"""Read and append to input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

import posixpath
from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendscope import storage
from lendscope.schema import TABLE_TYPES, to_ddl, require_columns


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table and cast its columns to the declared types.

    ``columns`` defaults to all declared columns. Raises an error listing any that are missing from the files.
    A table with no declared schema is read without casting.
    """
    path = _existing_path(spark, data_dir, name)
    return _cast_to_declared_types(
        spark.read.schema(_stored_schema(spark, path)).parquet(path), name, columns
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, with the same validation as :func:`read_table`."""
    path = _existing_path(spark, data_dir, name)
    reader = spark.readStream.schema(_stored_schema(spark, path))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_file(spark, path):
        # The file stream source requires a directory or glob, so use a glob that matches only this file.
        path = posixpath.join(data_dir, f"{{{name}.parquet}}")
    return _cast_to_declared_types(reader.parquet(path), name, columns)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return storage.exists(spark, _table_path(data_dir, name))


def append_rows(
    spark: SparkSession, data_dir: str, name: str, rows: Iterable[Sequence]
) -> None:
    """Append a small set of local rows as one file using the declared schema, creating the table if needed."""
    df = storage.create_local_df(spark, rows, to_ddl(TABLE_TYPES[name]))
    df.coalesce(1).write.mode("append").parquet(_table_path(data_dir, name))


def _table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def _existing_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"no table at {_table_path(data_dir, name)}")
    return _table_path(data_dir, name)


def _stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return the Parquet schema. Inference runs a Spark job, so cache it until the path's mtime or size changes."""
    stamp = storage.get_mtime_and_size(spark, path)
    return (
        _read_schema_cached(spark, path, stamp)
        if any(stamp)
        else spark.read.parquet(path).schema
    )


@lru_cache(maxsize=128)
def _read_schema_cached(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    return spark.read.parquet(path).schema


def _cast_to_declared_types(
    df: DataFrame, name: str, columns: Sequence[str] | None
) -> DataFrame:
    declared_types = TABLE_TYPES.get(name)
    selected_columns = list(columns or declared_types or df.columns)
    require_columns(df.columns, selected_columns, name)
    if declared_types is None:
        return df.select(selected_columns) if columns else df
    return df.selectExpr(
        *(
            f"CAST({column} AS {declared_types[column]}) AS {column}"
            for column in selected_columns
        )
    )
