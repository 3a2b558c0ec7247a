"""Monthly drift against a baseline of all rows before a start date."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, struct, when

from lendscope import storage
from lendscope.functions import histograms
from lendscope.functions.numeric import finite_or_null
from lendscope.functions.periods import (
    MAX_MONTHS,
    is_before,
    shift_months,
    is_on_or_after,
    start_of,
)
from lendscope.functions.sql import quoted
from lendscope.operators.distributions import (
    count_values,
    with_bin_counts,
    finite_values,
    histogram,
    ks_statistic,
    summarize_with_edges,
)
from lendscope.operators.profile import column_kinds
from lendscope.schema import require_columns

# Each month is pivoted into its own count column, so longer histories are processed in several passes.
MONTHS_PER_PASS = 24


def months_since(df: DataFrame, timestamp: str, start: date) -> list[date]:
    """Return the sorted start dates of the months that have rows on or after ``start``."""
    months_df = (
        df.filter(is_on_or_after(timestamp, start))
        .select(start_of("month", timestamp))
        .distinct()
    )
    return sorted(
        month for (month,) in storage.collect_bounded(months_df, MAX_MONTHS, "months")
    )


def drift_by_month(
    df: DataFrame,
    features: Sequence[str],
    timestamp: str,
    start: date,
    *,
    months: Sequence[date] | None = None,
    bins: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare each month from ``start`` onward with all rows before ``start`` and with the previous month.

    Returns, per group, feature and ``month_start`` with both baseline and actual values: ``n_expected``,
    ``n_actual``, ``psi``, ``ks`` and ``ks_previous``. The baseline rows are sorted once, not once per
    month. Pass ``months`` when they are cheaper to obtain than by scanning ``df``.
    """
    months = months_since(df, timestamp, start) if months is None else months
    periods_df = df.withColumns(
        {
            "is_expected": is_before(timestamp, start),
            "month": start_of("month", timestamp),
        }
    )
    values = finite_values(periods_df, features, [*by, "is_expected", "month"])
    batch_results = [
        _compare_months(values, [*by, "feature"], month_batch, bins)
        for month_batch in batched(months or [shift_months(start, 1)], MONTHS_PER_PASS)
    ]
    return reduce(DataFrame.unionByName, batch_results).filter(
        "n_expected > 0 AND n_actual > 0"
    )


def missing_by_month(
    df: DataFrame, features: Sequence[str], timestamp: str, start: date
) -> DataFrame:
    """Compute each feature's monthly missing rate from ``start`` onward and compare it with the baseline.

    Null, NaN and infinite values count as missing; the other drift metrics exclude them. ``expected_share``
    is the rate before ``start``. ``z`` is the change in standard errors, and is null if no values or all
    values are missing.
    """
    require_columns(df.columns, [timestamp, *features])
    numeric_cols = column_kinds(df)["numeric"]
    value_exprs = {
        name: finite_or_null(name) if name in numeric_cols else col(quoted(name))
        for name in features
    }
    counts = (
        df.filter(col(quoted(timestamp)).isNotNull())
        .groupBy(
            when(is_on_or_after(timestamp, start), start_of("month", timestamp)).alias(
                "month_start"
            )
        )
        .agg(
            count("*").alias("n"),
            *(
                count_if(value.isNull()).alias(name)
                for name, value in value_exprs.items()
            ),
        )
        .unpivot(
            ["month_start", "n"],
            [quoted(name) for name in features],
            "feature",
            "n_missing",
        )
    )
    # Each window partition has one row per month, plus a baseline row with a null month_start.
    feature_window = Window.partitionBy("feature")
    is_expected = col("month_start").isNull()
    comparison_df = counts.withColumns(
        {
            f"expected_{name}": F.max(when(is_expected, col(name))).over(feature_window)
            for name in ("n", "n_missing")
        }
    )
    rate_change = "n_missing / n - expected_n_missing / expected_n"
    pooled_rate = "((n_missing + expected_n_missing) / (n + expected_n))"
    return comparison_df.filter(
        "month_start IS NOT NULL AND expected_n IS NOT NULL"
    ).selectExpr(
        "month_start",
        "feature",
        "n",
        "n_missing",
        "n_missing / n AS missing_share",
        "expected_n_missing / expected_n AS expected_share",
        f"try_divide({rate_change}, sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / n + 1 / expected_n))) AS z",
    )


def _compare_months(
    values: DataFrame, keys: Sequence[str], months: Sequence[date], bins: int
) -> DataFrame:
    def count_col_name(month: date) -> str:
        return f"month_{month.year}_{month.month}"

    previous_months = {month: shift_months(month, -1) for month in months}
    conditions = {"expected": col("is_expected")} | {
        count_col_name(month): expr(
            f"month = DATE '{month}'"
            + (" AND NOT is_expected" if month in months else "")
        )
        for month in sorted({*months, *previous_months.values()})
    }
    month_metrics = [
        struct(
            expr(f"DATE '{month}' AS month_start"),
            expr(f"sum({count_col_name(month)}) AS n_actual"),
            ks_statistic("expected", count_col_name(month)).alias("ks"),
            ks_statistic(
                count_col_name(previous_months[month]), count_col_name(month)
            ).alias("ks_previous"),
        )
        for month in months
    ]
    counts = count_values(values, keys, conditions)
    summary = summarize_with_edges(
        counts, keys, list(conditions), bins, array(*month_metrics).alias("months")
    )
    bin_counts_df = with_bin_counts(counts, summary, keys, list(conditions))
    month_count_sql = (
        f"array({', '.join(f'cell.{count_col_name(month)}' for month in months)})[turn]"
    )
    monthly_df = bin_counts_df.selectExpr(
        "*", "posexplode(months) AS (turn, month)"
    ).selectExpr(
        *keys,
        "n_expected",
        "month.*",
        "edges",
        f"transform(cells, cell -> struct(cell.bin, cell.expected, {month_count_sql} AS actual)) AS cells",
    )
    histograms_df = monthly_df.withColumns(
        {f"{sample}_bins": histogram(sample) for sample in ("expected", "actual")}
    )
    psi = histograms.psi("expected_bins", "actual_bins").alias("psi")
    return histograms_df.select(
        *keys, "month_start", "n_expected", "n_actual", psi, "ks", "ks_previous"
    )
