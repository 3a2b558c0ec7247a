"""Exact distributions of numeric columns: value counts, quantiles and distances between samples.

The input is scanned once into a materialized table with one row per feature and distinct value and one
count column per sample. All other statistics are computed from that table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    count_if,
    expr,
    lit,
    struct,
)

from lendscope import storage
from lendscope.functions import histograms
from lendscope.functions.numeric import is_finite
from lendscope.functions.rounding import count_rounded_values
from lendscope.functions.sql import quoted
from lendscope.operators.joins import join_with_nulls, lookup_join
from lendscope.operators.ordering import range_count, with_running_totals


def finite_values(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into rows of ``id_cols``, ``feature`` and ``value``, keeping only finite values."""
    if not features:
        raise ValueError("at least one numeric feature is needed")
    quoted_names = [quoted(name) for name in features]
    doubles = df.selectExpr(
        *map(quoted, id_cols), *(f"double({name}) AS {name}" for name in quoted_names)
    )
    return doubles.unpivot(list(id_cols), quoted_names, "feature", "value").filter(
        is_finite("value")
    )


def count_values(
    values: DataFrame, keys: Sequence[str], samples: Mapping[str, Column]
) -> DataFrame:
    """Materialize the count of rows matching each sample's condition, per group and distinct ``value``."""
    counts = [count_if(condition).alias(name) for name, condition in samples.items()]
    return storage.materialize(values.groupBy(*keys, "value").agg(*counts))


def describe(
    counts: DataFrame,
    keys: Sequence[str],
    samples: Sequence[str],
    bins: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with ``n_<sample>``, the first sample's ``quantiles`` and ``extra_aggs``.

    The ``bins + 1`` quantiles run from the minimum to the maximum and are interpolated linearly at the
    exact positions ``k * (n - 1) / bins``. Only values adjacent to those positions, at most two per
    quantile, are shuffled. ``extra_aggs`` may reference the running totals.
    """
    if bins < 1:
        raise ValueError(f"the number of bins must be at least 1, not {bins}")
    reference = samples[0]
    sample_sizes = [expr(f"sum({name}) AS n_{name}") for name in samples]
    neighbour_sql = f"IF({_is_next_to_quantile(reference, bins)}, struct(cum_{reference} AS through, value), NULL)"
    summary = (
        with_running_totals(counts, keys, "value", samples)
        .groupBy(*keys)
        .agg(
            expr(f"sort_array(collect_list({neighbour_sql})) AS marks"),
            *sample_sizes,
            *extra_aggs,
        )
    )
    return summary.withColumn(
        "quantiles", _interpolate_quantiles("marks", f"n_{reference}", bins)
    ).drop("marks")


def ks_statistic(sample_a: str, sample_b: str) -> Column:
    """Return the two-sample Kolmogorov-Smirnov statistic as an aggregate for :func:`describe`.

    The difference is computed on integer counts and divided only once, so 1/10 compares equal to 0.1.
    """
    scaled_diff = f"abs(double(cum_{sample_a}) * total_{sample_b} - double(cum_{sample_b}) * total_{sample_a})"
    return expr(
        f"try_divide(max({scaled_diff}), double(sum({sample_a})) * sum({sample_b}))"
    )


def exact_quantiles(
    df: DataFrame, features: Sequence[str], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n_values`` and ``bins + 1`` quantiles for each group and feature with finite values."""
    keys = [*by, "feature"]
    counts = count_values(finite_values(df, features, by), keys, {"values": lit(True)})
    return describe(counts, keys, ["values"], bins)


def quantile_lists(
    df: DataFrame, features: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Collect the quantiles of :func:`exact_quantiles` by feature, omitting features with no finite values.

    Large tables are scanned twice to avoid a full sort. The first pass counts rounded values to find the narrow
    buckets containing the quantiles. The second counts unrounded values in those buckets only. Rounding the
    remaining values never moves one across a quantile, so the result is exact.
    """
    if not features or bins < 1 or range_count(df) == 1:
        summary = exact_quantiles(df, features, bins)
    else:
        rounded_counts = storage.materialize(count_rounded_values(df, features, {}))
        neighbours = with_running_totals(
            rounded_counts, ["feature"], "value", ["values"]
        ).filter(_is_next_to_quantile("values", bins))
        buckets = storage.collect_bounded(
            neighbours.groupBy("feature").agg(collect_list("value")),
            len(features),
            "features",
        )
        counts = storage.materialize(count_rounded_values(df, features, dict(buckets)))
        summary = describe(counts, ["feature"], ["values"], bins)
    return dict(
        storage.collect_bounded(
            summary.select("feature", "quantiles"), len(features), "features"
        )
    )


def summarize_with_edges(
    counts: DataFrame,
    keys: Sequence[str],
    samples: Sequence[str],
    bins: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Materialize the result of :func:`describe`, with the distinct quantiles as bin ``edges``."""
    summary = describe(counts, keys, samples, bins, *extra_aggs)
    return storage.materialize(
        summary.withColumn("edges", array_distinct("quantiles")).drop("quantiles")
    )


def with_bin_counts(
    counts: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    samples: Sequence[str],
    extra_bin_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a ``cells`` array to the summary with each sample's count by quantile ``bin`` and ``extra_bin_cols``.

    All bin indices are monotonic in the value, so the number of cells is linear in the number of bins.
    """
    bin_cols = {
        "bin": histograms.bin_index("value", "edges"),
        "outside": expr("value < get(edges, 0) OR value > get(edges, size(edges) - 1)"),
        **(extra_bin_cols or {}),
    }
    cells = (
        lookup_join(counts, summary, keys)
        .withColumns(bin_cols)
        .groupBy(*keys, *bin_cols)
        .agg(*(expr(f"sum({name}) AS {name}") for name in samples))
        .groupBy(*keys)
        .agg(collect_list(struct(*bin_cols, *samples)).alias("cells"))
    )
    return join_with_nulls(cells, summary, keys)


def sum_cells(condition: str, sample: str) -> str:
    """Return SQL summing a sample's counts in :func:`with_bin_counts` ``cells`` matching a condition on ``cell``."""
    return f"aggregate(cells, 0L, (total, cell) -> total + IF({condition}, cell.{sample}, 0))"


def histogram(
    sample: str, bin_sql: str = "cell.bin", length: str = "size(edges) - 1"
) -> Column:
    """Return a sample's counts in bins 1 to ``length``, by default the quantile bins of :func:`with_bin_counts`."""
    counts = f"transform(sequence(1, {length}), place -> {sum_cells(f'{bin_sql} = place', sample)})"
    return expr(f"IF({length} < 1, array(), {counts})")


def _is_next_to_quantile(sample: str, bins: int) -> str:
    """Return a SQL predicate for values whose rank range is less than one rank from a quantile position."""
    max_rank = f"(total_{sample} - 1)"
    quantile_index = f"(({bins} * cum_{sample} - 1) DIV greatest({max_rank}, 1))"
    return f"{sample} > 0 AND {quantile_index} * {max_rank} > {bins} * (cum_{sample} - {sample} - 1)"


def _interpolate_quantiles(neighbours_col: str, count_col: str, bins: int) -> Column:
    """Linearly interpolate each quantile between its neighbouring values, starting from the nearer one."""

    def value_at(rank: str) -> str:
        return f"get(filter({neighbours_col}, mark -> mark.through > {rank}), 0).value"

    scaled_rank = f"k * ({count_col} - 1)"
    bounds = f"""transform(sequence(0, {bins}), k -> named_struct(
        'low', {value_at(f"{scaled_rank} DIV {bins}")},
        'high', {value_at(f"({scaled_rank} + {bins - 1}) DIV {bins}")},
        'share', {scaled_rank} % {bins} / {bins}))"""
    interpolated = """IF(s.share < 0.5D, s.low + (s.high - s.low) * s.share,
                                    s.high - (s.high - s.low) * (1 - s.share))"""
    return expr(
        f"IF({count_col} = 0, array(), transform({bounds}, s -> {interpolated}))"
    )
