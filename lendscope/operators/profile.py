"""Column profiling for any DataFrame with scalar columns.

Exact cardinalities take a single shuffle on (column, value), regardless of the number of columns. Partial
aggregation collapses frequent values before the shuffle, and the rest are distributed evenly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lendscope import storage
from lendscope.functions.categories import BANDS, CATEGORY_ENCODINGS, SUBTOTAL
from lendscope.functions.numeric import percent_half_even
from lendscope.functions.periods import day_of
from lendscope.functions.sql import quoted
from lendscope.operators.features import add_solvency_features, clean_features
from lendscope.operators.ordering import top_n_per_group
from lendscope.operators.sketches import merge_group
from lendscope.schema import EmptyDatasetError, require_columns, require_rows

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14

_TYPES_BY_KIND = {
    "numeric": (NumericType,),
    "categorical": (StringType, BooleanType),
    "temporal": (DateType, TimestampType, TimestampNTZType),
}


def column_kinds(df: DataFrame) -> dict[str, list[str]]:
    """Group column names into 'numeric', 'categorical' and 'temporal', preserving schema order."""
    return {
        kind: [field.name for field in df.schema if _kind(field.dataType) == kind]
        for kind in _TYPES_BY_KIND
    }


def summarize(
    df: DataFrame, order_by: str | None = None, *, examples: int = 5
) -> DataFrame:
    """Return one row per column with its type, kind, missing count, exact cardinality and example values.

    Null and NaN count as missing. Examples are the first distinct values by ``order_by``, or the smallest
    values if it is omitted; non-string examples are then sorted. ``position`` ranks the columns by
    descending percentage of missing values.
    """
    require_rows(df)
    columns = df.columns
    counts_df = storage.materialize(_count_values(df, columns, order_by=order_by))
    totals_df = _column_totals(counts_df, [])
    profile_df = totals_df.join(
        _collect_examples(counts_df, examples), "ordinal", "left"
    ).select(
        "ordinal",
        lit(columns)[col("ordinal")].alias("column_name"),
        lit([dtype for _, dtype in df.dtypes])[col("ordinal")].alias("data_type"),
        lit([_kind(field.dataType) for field in df.schema])[col("ordinal")].alias(
            "kind"
        ),
        "n_missing",
        percent_half_even("n_missing", "n_rows").alias("pct_missing"),
        "cardinality",
        expr(
            "coalesce(sort_array(array_compact(met.number)), array()) AS number_examples"
        ),
        expr("coalesce(array_compact(met.text), array()) AS text_examples"),
    )
    # An unpartitioned window is safe here because there is only one row per column.
    missing_rank_window = Window.orderBy(desc("pct_missing"), "ordinal")
    return profile_df.withColumns(
        {
            "text_examples": expr(
                "IF(data_type = 'string', text_examples, sort_array(text_examples))"
            ),
            "position": row_number().over(missing_rank_window),
        }
    ).drop("ordinal")


def summarize_groups(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row count, missing count and exact cardinality of each column within each group."""
    require_columns(df.columns, [*by, *columns])
    return _column_totals(_count_values(df, columns, by=by), by).select(
        *by,
        lit(list(columns))[col("ordinal")].alias("column_name"),
        "n_rows",
        "n_missing",
        expr("n_missing / n_rows AS missing_share"),
        "cardinality",
    )


def summarize_approximately(df: DataFrame) -> DataFrame:
    """Compute exact missing counts and HyperLogLog cardinality estimates in one scan, shuffling only the sketches."""
    partial_aggs = [expr("count(*) AS n")]
    column_stats = []
    for ordinal, field in enumerate(df.schema):
        value = _nan_to_null_sql(field)
        partial_aggs += [
            expr(f"count({value}) AS present_{ordinal}"),
            expr(
                f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {SKETCH_BITS}) AS sketch_{ordinal}"
            ),
        ]
        column_stats.append(
            struct(
                lit(field.name).alias("column_name"),
                expr("coalesce(sum(n), 0) AS n_rows"),
                expr(f"coalesce(sum(n - present_{ordinal}), 0) AS n_missing"),
                expr(
                    f"hll_sketch_estimate(hll_union_agg(sketch_{ordinal})) AS cardinality"
                ),
            )
        )
    merged_df = (
        df.groupBy(merge_group())
        .agg(*partial_aggs)
        .agg(array(*column_stats).alias("columns"))
    )
    return merged_df.select(inline("columns"))


def class_distribution(df: DataFrame, target_col: str) -> DataFrame:
    """Return the row count and percentage per class, most frequent first. Missing values are labelled 'nan'."""
    require_columns(df.columns, [target_col])
    num_rows = df.count()
    if not num_rows:
        raise EmptyDatasetError()
    counts_df = df.groupBy(
        expr(f"{_nan_to_null_sql(df.schema[target_col])} AS value")
    ).count()
    categories_df = counts_df.selectExpr(
        "coalesce(string(value), 'nan') AS category",
        "count AS n",
        f"{num_rows}L AS total",
    )
    distribution_df = categories_df.select(
        "category", "n", percent_half_even("n", "total").alias("percent")
    )
    return distribution_df.orderBy(desc("n"), "category")


def approval_cube(loans_df: DataFrame) -> DataFrame:
    """Aggregate approvals and mean debt-to-income ratio for each combination of the three bands, with 'ALL' subtotals.

    Loans are pre-aggregated to the finest grain so that the cube does not replicate them for each grouping set.
    """
    aggregated_df = (
        clean_features(add_solvency_features(loans_df))
        .groupBy(*(band.segment().alias(name) for name, band in BANDS.items()))
        .agg(
            expr("count(*) AS n"),
            expr("count_if(loan_status = 1) AS approved"),
            expr("count_if(loan_status = 0) AS refused"),
            expr("sum(dti) AS dti_sum"),
            expr("count(dti) AS dti_count"),
        )
    )
    cube_df = aggregated_df.cube(*BANDS).agg(
        expr("sum(n) AS n"),
        expr("sum(approved) AS n_approved"),
        expr("sum(refused) AS n_refused"),
        expr("try_divide(sum(approved), sum(approved + refused)) AS approval_rate"),
        expr("try_divide(sum(dti_sum), sum(dti_count)) AS mean_dti"),
    )
    return cube_df.fillna(SUBTOTAL, list(BANDS))


def unmapped_values(applications_df: DataFrame) -> DataFrame:
    """Report categories that fall back to a default code, with row and branch counts and first and last seen dates."""
    unmapped_cols = {
        encoding.source: when(~encoding.is_known(), col(encoding.source))
        for encoding in CATEGORY_ENCODINGS.values()
    }
    unmapped_df = (
        applications_df.withColumns({**unmapped_cols, "day": day_of("application_ts")})
        .unpivot(["branch_id", "day"], list(unmapped_cols), "column_name", "raw_value")
        .filter("raw_value IS NOT NULL")
    )
    return unmapped_df.groupBy("column_name", "raw_value").agg(
        count("*").alias("n"),
        countDistinct("branch_id").alias("n_branches"),
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
    )


def _kind(data_type: DataType) -> str:
    return next(
        (
            kind
            for kind, types in _TYPES_BY_KIND.items()
            if isinstance(data_type, types)
        ),
        "other",
    )


def _nan_to_null_sql(field: StructField) -> str:
    """Return SQL that replaces NaN with null. Spark's grouping and hashing already treat 0.0 and -0.0 as equal."""
    name = quoted(field.name)
    is_floating_point = isinstance(field.dataType, (FloatType, DoubleType))
    return f"IF(isnan({name}), NULL, {name})" if is_floating_point else name


def _count_values(
    df: DataFrame,
    columns: Sequence[str],
    *,
    by: Sequence[str] = (),
    order_by: str | None = None,
) -> DataFrame:
    """Count rows per group, column ``ordinal`` and value. Each data type gets its own slot column to avoid casts."""
    fields = [df.schema[name] for name in columns]
    data_types = list(dict.fromkeys(field.dataType for field in fields))
    slot_cols = [f"slot_{index}" for index in range(len(data_types))]
    stack_rows = [
        ", ".join(
            [
                str(ordinal),
                *(
                    _nan_to_null_sql(field) if field.dataType == t else "NULL"
                    for t in data_types
                ),
            ]
        )
        for ordinal, field in enumerate(fields)
    ]
    unpivoted_df = storage.repartition_if_small(df).selectExpr(
        *map(quoted, by),
        f"{quoted(order_by) if order_by else 0} AS first_met",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (ordinal, {', '.join(slot_cols)})",
    )
    counts_df = unpivoted_df.groupBy(*by, "ordinal", *slot_cols).agg(
        count("*").alias("n"), F.min("first_met").alias("first_met")
    )
    return counts_df.withColumn(
        "missing", expr(" AND ".join(f"{name} IS NULL" for name in slot_cols))
    )


def _column_totals(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*by, "ordinal").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(IF(missing, n, 0)) AS n_missing"),
        expr("count_if(NOT missing) AS cardinality"),
    )


def _collect_examples(counts_df: DataFrame, examples: int) -> DataFrame:
    """Collect each column's first distinct values into the ordered array ``met``, as ``number`` or ``text``."""
    slot_fields = [
        field for field in counts_df.schema if field.name.startswith("slot_")
    ]
    numeric_exprs = ["double(NULL)"]
    string_exprs = ["string(NULL)"]
    for slot in slot_fields:
        kind = _kind(slot.dataType)
        if kind == "numeric":
            numeric_exprs.append(f"double({slot.name})")
        elif kind == "temporal":
            string_exprs.append(f"substring_index(string({slot.name}), '.', 1)")
        else:
            string_exprs.append(f"string({slot.name})")
    order_cols = ["first_met", *(slot.name for slot in slot_fields)]
    examples_df = top_n_per_group(
        counts_df.filter("NOT missing"), ["ordinal"], order_cols, examples, "turn"
    )
    example_sql = f"struct(turn, coalesce({', '.join(numeric_exprs)}) AS number, coalesce({', '.join(string_exprs)}) AS text)"
    return examples_df.groupBy("ordinal").agg(
        expr(f"sort_array(collect_list({example_sql})) AS met")
    )
