"""Approximate statistics with bounded error, for screening tables that are too large to sort.

Each builds quantile sketches in a single scan and merges them in two stages: first within groups of tasks, each
summarised by a fixed number of quantile points, and then across groups by weighting those points by row count.
The bound is on rank error, so ties and outliers do not affect it, and it does not grow with the number of groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, percentile_approx, split

from lendscope.operators.distributions import finite_values
from lendscope.operators.ordering import whole

# A sketch's relative rank error is at most 1/ACCURACY, and reducing it to points adds 1/(2*POINTS). An AUC
# or KS statistic computed from two sketched distributions is thus within 0.0014 of the exact value.
ACCURACY = 5_000
POINTS = 1_000
# Merge fan-in: one task merges the sketches of up to this many scan tasks, regardless of scan size.
TASKS_PER_MERGE = 1_024


def merge_group() -> Column:
    """Return a grouping key shared by the rows of :data:`TASKS_PER_MERGE` consecutive partitions."""
    return expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}")


def approximate_percentiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the exact count ``n`` and approximate percentile ``edge`` per feature and ``percent`` from 1 to 99."""
    window = Window.partitionBy("feature").orderBy("point")
    cumulative_df = _build_quantile_sketches(
        finite_values(df, features), ["feature"]
    ).withColumns(
        {
            "cum": F.sum("weight").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("weight").over(whole(window)),
        }
    )
    ranges_df = cumulative_df.selectExpr(
        "*", "100 * (cum - weight) DIV total + 1 AS low", "100 * cum DIV total AS high"
    )
    percentiles_df = ranges_df.filter("low <= high").selectExpr(
        "feature",
        "explode(sequence(int(low), int(high))) AS percent",
        f"total DIV {POINTS} AS n",
        "point AS edge",
    )
    return percentiles_df.filter("percent < 100")


def approximate_ks(
    expected: DataFrame, actual: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return exact counts and the estimated ``ks`` for each feature with finite values in both datasets."""
    values = finite_values(expected, features).withColumn("side", lit(0))
    values = values.unionByName(
        finite_values(actual, features).withColumn("side", lit(1))
    )
    return _estimate_ks_and_auc(values, ["feature"]).selectExpr(
        "feature", "n_0 AS n_expected", "n_1 AS n_actual", "ks"
    )


def approximate_ranking(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return exact ``n`` and ``positives`` and estimated ``auc``, ``gini`` and ``ks`` per group with both classes."""
    metrics_df = _estimate_ks_and_auc(
        cases.selectExpr(*by, "label AS side", "score AS value"), by
    )
    return metrics_df.selectExpr(
        *by, "n_0 + n_1 AS n", "n_1 AS positives", "auc", "2 * auc - 1 AS gini", "ks"
    )


def _build_quantile_sketches(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return :data:`POINTS` quantile ``point`` rows per key and merge group, with the row count as ``weight``."""
    midpoints = split(
        lit(",".join(repr((step + 0.5) / POINTS) for step in range(POINTS))), ","
    )
    quantiles = percentile_approx("value", midpoints.cast("array<double>"), ACCURACY)
    sketches_df = values.groupBy(*keys, merge_group()).agg(
        count("*").alias("weight"), quantiles.alias("points")
    )
    return sketches_df.select(*keys, "weight", explode("points").alias("point"))


def _estimate_ks_and_auc(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the KS statistic between sides 0 and 1, and the AUC with side 1 as the positive class."""
    # Each window partition holds 2 * POINTS rows per merge group. Tied points enter the running sums together.
    window = Window.partitionBy(*keys).orderBy("point")
    frames = {
        "cum": window,
        "tied": window.rangeBetween(Window.currentRow, Window.currentRow),
        "all": whole(window),
    }
    cumulative_df = _build_quantile_sketches(values, [*keys, "side"]).withColumns(
        {
            f"{name}_{side}": F.sum(expr(f"IF(side = {side}, weight, 0)")).over(frame)
            for name, frame in frames.items()
            for side in (0, 1)
        }
    )
    concordant_pairs = "sum(side * weight * (cum_0 - tied_0 / 2))"
    return (
        cumulative_df.filter("all_0 > 0 AND all_1 > 0")
        .groupBy(*keys)
        .agg(
            *(expr(f"max(all_{side}) DIV {POINTS} AS n_{side}") for side in (0, 1)),
            expr("round(max(abs(cum_0 / all_0 - cum_1 / all_1)), 12) AS ks"),
            expr(f"round({concordant_pairs} / max(all_0) / max(all_1), 12) AS auc"),
        )
    )
