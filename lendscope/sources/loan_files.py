"""Read applications directly from CSV or JSON files that have not been ingested into a table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from lendscope import storage
from lendscope.functions.parsing import file_position_columns, cast_field
from lendscope.functions.sql import quoted
from lendscope.operators.ordering import with_row_numbers
from lendscope.schema import KEY, TABLE_TYPES
from lendscope.sources.csv_files import read_csv


def read_loans(
    spark: SparkSession, path: str, *, types: Mapping[str, str] | None = None, **options
) -> DataFrame:
    """Read loans with their declared types, generating ``application_id`` in file order if the column is missing.

    Paths ending in ``.json`` contain one object or one array of objects per file; ``.jsonl`` paths contain
    one object per line. Any other path is read as CSV, with ``options`` passed to ``read_csv``. Undeclared
    columns are preserved, as strings in the case of JSON.
    """
    column_types = {**TABLE_TYPES["loan_applications"], **(types or {})}
    read_fn = _read_json if path.endswith((".json", ".jsonl")) else read_csv
    loans_df = read_fn(spark, path, types=column_types, **options)
    if KEY in loans_df.columns:
        return loans_df
    with_position_df = loans_df.select(
        struct(*map(quoted, loans_df.columns)).alias("loan"), *file_position_columns()
    )
    return with_row_numbers(with_position_df, [], with_position_df.columns[1:]).select(
        col("position").alias(KEY), "loan.*"
    )


def _read_json(
    spark: SparkSession, path: str, *, types: Mapping[str, str], **options
) -> DataFrame:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no JSON input at {path}")
    reader_options = {
        "multiLine": path.endswith(".json"),
        "primitivesAsString": True,
        **options,
    }
    raw_df = spark.read.options(**reader_options).json(
        path, columnNameOfCorruptRecord="_unreadable"
    )
    if "_unreadable" in raw_df.columns:
        raise ValueError(f"{path} holds something other than well-formed JSON objects")
    declared_cols = [
        cast_field(name, types[name]).alias(name)
        for name in types
        if name in raw_df.columns
    ]
    extra_cols = [
        quoted(name) if dtype == "string" else to_json(quoted(name)).alias(name)
        for name, dtype in raw_df.dtypes
        if name not in types
    ]
    return raw_df.select(*declared_cols, *extra_cols)
