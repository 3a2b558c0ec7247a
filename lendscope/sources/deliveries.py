"""Parse CSV files delivered by branches, each with its own delimiter and header.

A delivery consists of two tables: ``files`` (``file_id``, ``sep``) and ``lines`` (``file_id``, ``line_no``,
``line``). Headers are resolved once per file and joined to the lines, which are parsed in parallel.
Lines are never grouped by file for parsing, so one large file costs no more than many small ones.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    count,
    decode,
    expr,
    lit,
    regexp_replace,
    transform,
    when,
)

from lendscope import storage
from lendscope.functions.codegen import split_codegen_methods
from lendscope.functions.parsing import (
    has_unclosed_quote,
    file_position_columns,
    split_fields,
    cast_field,
    unquote_sql,
)
from lendscope.functions.sql import quoted
from lendscope.operators.joins import lookup_join
from lendscope.operators.ordering import with_row_numbers
from lendscope.schema import INPUTS, LOAN_TYPES

BYTE_ORDER_MARK = "\ufeff"


class Delivery:
    """Delivered files and their raw lines. ``types`` overrides or extends the declared loan schema."""

    def __init__(
        self, files: DataFrame, lines: DataFrame, types: Mapping[str, str] | None = None
    ):
        self.files = files
        self.lines = lines
        self.types = {**LOAN_TYPES, **(types or {})}

    def validate(self) -> DataFrame:
        """Return one row per file with ``status``, ``missing_columns``, ``n_records`` and ``n_rejected``.

        The status is 'missing' if there is no header line, 'empty' if there are no records,
        'missing_columns' if the header lacks an input column, and 'ok' otherwise.
        """
        return self._statuses(self._records())

    def receipts(self) -> DataFrame:
        """Return the :meth:`validate` report from the cached parsed records, for callers that also load the files."""
        return self._statuses(self._parsed)

    def loans(self, *, complete_files_only: bool = False) -> DataFrame:
        """Return one typed row per valid record, optionally only from files that have all input columns."""
        valid_df = self._parsed.filter("reason IS NULL")
        if complete_files_only:
            valid_df = valid_df.filter("complete_file")
        return valid_df.select("file_id", "line_no", *map(quoted, self.types))

    def rejected_lines(self) -> DataFrame:
        """Return the malformed records with their rejection ``reason`` and raw line."""
        return self._parsed.filter("reason IS NOT NULL").select(
            "file_id", "line_no", "reason", "line"
        )

    def record_counts(self) -> tuple[int, int]:
        """Return the counts of valid and rejected records."""
        return tuple(
            self._parsed.selectExpr("count_if(reason IS NULL)", "count(reason)").first()
        )

    def incomplete_files(self) -> DataFrame:
        """Return the files whose header lacks input columns, with the missing column names."""
        return self._layouts.filter("missing_columns != ''").select(
            "file_id", "missing_columns"
        )

    @cached_property
    def _layouts(self) -> DataFrame:
        """Per-file layout: delimiter, header column count, and the index of each expected column."""
        headers_df = self.lines.filter("line_no = 1").select(
            "file_id", regexp_replace("line", f"^{BYTE_ORDER_MARK}", "").alias("header")
        )
        parsed_headers_df = (
            self.files.select("file_id", "sep")
            .join(headers_df, "file_id", "left")
            .withColumn("fields", split_fields("header", "sep"))
            .withColumn(
                "names", expr(f"transform(fields, field -> {unquote_sql('field')})")
            )
        )
        column_indices = transform(
            lit(list(self.types)), lambda name: array_position("names", name) - 1
        )
        return storage.materialize(
            parsed_headers_df.select(
                "file_id",
                "sep",
                array_size("names").alias("width"),
                column_indices.cast("array<int>").alias("places"),
                array_join(array_except(lit(list(INPUTS)), "names"), ",").alias(
                    "missing_columns"
                ),
            )
        )

    def _records(self) -> DataFrame:
        data_lines_df = storage.repartition_if_small(
            self.lines.filter("line_no > 1 AND line != ''"), "file_id", "line_no"
        )
        joined_df = lookup_join(
            data_lines_df, self._layouts.filter("width IS NOT NULL"), ["file_id"]
        )
        rejection_reason = when(has_unclosed_quote("line"), "unclosed_quote").when(
            expr("size(fields) > width"), "too_many_fields"
        )
        return joined_df.withColumn("fields", split_fields("line", "sep")).withColumn(
            "reason", rejection_reason
        )

    @cached_property
    def _parsed(self) -> DataFrame:
        """All records, parsed once and reused for the loan table, the quarantine and the counts."""
        extracted_df = self._records().selectExpr(
            "file_id",
            "line_no",
            "reason",
            "IF(reason IS NULL, NULL, line) AS line",
            "missing_columns = '' AS complete_file",
            *(
                f"get(fields, places[{index}]) AS {quoted(name)}"
                for index, name in enumerate(self.types)
            ),
        )
        unquote_exprs = {
            name: split_codegen_methods(expr(unquote_sql(quoted(name))))
            for name in self.types
        }
        cast_exprs = {
            name: split_codegen_methods(cast_field(name, dtype))
            for name, dtype in self.types.items()
        }
        return storage.materialize(
            extracted_df.withColumns(unquote_exprs).withColumns(cast_exprs)
        )

    def _statuses(self, records_df: DataFrame) -> DataFrame:
        counts_df = records_df.groupBy("file_id").agg(
            count("*").alias("n_records"), count("reason").alias("n_rejected")
        )
        return self._layouts.join(counts_df, "file_id", "left").selectExpr(
            "file_id",
            """CASE WHEN width IS NULL THEN 'missing'
                    WHEN n_records IS NULL THEN 'empty'
                    WHEN missing_columns != '' THEN 'missing_columns'
                    ELSE 'ok' END AS status""",
            "missing_columns",
            "coalesce(n_records, 0) AS n_records",
            "coalesce(n_rejected, 0) AS n_rejected",
        )


def delivery_from_files(
    spark: SparkSession,
    path: str,
    *,
    sep: str = ",",
    encoding: str = "UTF-8",
    types: Mapping[str, str] | None = None,
) -> Delivery:
    """Build a delivery from the CSV files under a path; ``files`` maps each ``file_id`` to its file name.

    Large files are read in splits. The encoding must represent a newline as a single byte, as UTF-8 and
    ISO-8859-1 do. Zero-byte files have no lines and are omitted.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no CSV input at {path}")
    if "\n".encode(encoding) != b"\n":
        raise ValueError(
            f"{encoding} files cannot be cut into lines; read them with read_csv"
        )
    decoded_line = decode(col("value").cast("binary"), encoding)
    lines_df = spark.read.text(path).select(
        *file_position_columns(), decoded_line.alias("line")
    )
    numbered_df = with_row_numbers(
        lines_df, ["file_name"], ["split_start", "order_in_split"]
    ).selectExpr(
        "xxhash64(file_name) AS file_id",
        "file_name",
        "int(position) AS line_no",
        "line",
    )
    files_df = numbered_df.filter("line_no = 1").select(
        "file_id", "file_name", lit(sep).alias("sep")
    )
    return Delivery(files_df, numbered_df.drop("file_name"), types)
