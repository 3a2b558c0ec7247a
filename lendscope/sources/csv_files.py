"""CSV I/O: read external files, export datasets, and read those exports back."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendscope import storage
from lendscope.functions.parsing import cast_field
from lendscope.functions.sql import quoted
from lendscope.schema import LOAN_TYPES, require_rows

log = logging.getLogger(__name__)

# Cap the file size: CSV files that may contain quoted newlines are not splittable, so one task reads each file.
MAX_RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    sep: str = ",",
    encoding: str = "UTF-8",
    types: Mapping[str, str] | None = None,
    limit: int | None = None,
    **options,
) -> DataFrame:
    """Read CSV files that share the same header.

    Loan columns are cast to their declared types, which ``types`` overrides or extends; other columns remain
    strings. Missing-value markers and uncastable values become null. Extra ``options`` are passed to Spark's CSV
    reader. For files with differing headers, use :func:`lendscope.sources.deliveries.delivery_from_files`.

    Raises:
        FileNotFoundError: if the path does not exist.
        EmptyDatasetError: if the files contain no records.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no CSV input at {path}")
    reader_options = {
        **_CSV_OPTIONS,
        "sep": sep,
        "encoding": encoding,
        "enforceSchema": False,
        **options,
    }
    raw_df = spark.read.options(**reader_options).csv(path)
    require_rows(raw_df, path)
    column_types = {**LOAN_TYPES, **(types or {})}
    typed_df = raw_df.select(
        [
            cast_field(name, column_types.get(name, "string")).alias(name)
            for name in raw_df.columns
        ]
    )
    return typed_df if limit is None else typed_df.limit(limit)


def save_csv(df: DataFrame, path: str, *, encoding: str = "UTF-8") -> None:
    """Write a DataFrame as CSV files with a header, overwriting any existing output.

    Nulls, NaNs and empty strings all become empty fields; all other values are written losslessly.
    """
    select_exprs = [
        f"{_blank_as_null(quoted(name), dtype)} AS {quoted(name)}"
        for name, dtype in df.dtypes
    ]
    writer = (
        storage.get_overwrite_writer(df.selectExpr(*select_exprs), path)
        .format("csv")
        .options(**_CSV_OPTIONS)
    )
    writer.options(
        encoding=encoding, lineSep="\n", maxRecordsPerFile=MAX_RECORDS_PER_FILE
    ).save()
    log.info("saved %d columns to %s", len(select_exprs), path)


def read_saved_csv(
    spark: SparkSession, path: str, schema: StructType | str, *, encoding: str = "UTF-8"
) -> DataFrame:
    """Read files written by :func:`save_csv`. Only empty fields become null, so strings like NA are preserved."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.options(
        encoding=encoding, lineSep="\n", multiLine=True, mode="FAILFAST"
    ).csv(path)


def _blank_as_null(column: str, dtype: str) -> str:
    if dtype in ("float", "double"):
        return f"IF(isnan({column}), NULL, {column})"
    return f"nullif({column}, '')" if dtype == "string" else column
