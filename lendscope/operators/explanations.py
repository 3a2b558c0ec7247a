"""Reports on Shapley contributions: global importance, feature dependence and adverse action reasons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, posexplode, row_number, when

from lendscope import storage
from lendscope.functions.sql import double
from lendscope.models import StoredModel
from lendscope.operators.ordering import with_running_totals
from lendscope.operators.scoring import score
from lendscope.operators.shapley import with_contributions, with_interactions

# A contribution must exceed this to count as an adverse action reason.
MIN_REASON_CONTRIBUTION = 1e-9
# Contributions within this floating-point tolerance are treated as equal.
ROUNDING_TOLERANCE = 1e-14


def global_importance(contributions: DataFrame) -> DataFrame:
    """Return the mean absolute, minimum and maximum contribution and the importance rank per model and feature.

    ``direction`` is the correlation between feature value and contribution, or null if either is constant.
    """
    masked_contribution = "IF(feature_value IS NULL, NULL, contribution)"
    has_variance = (
        f"max(feature_value) > min(feature_value)"
        f" AND max({masked_contribution}) - min({masked_contribution}) > {double(ROUNDING_TOLERANCE)}"
    )
    correlation = f"try_divide(covar_pop(feature_value, contribution), stddev_pop(feature_value) * stddev_pop({masked_contribution}))"
    summary = contributions.groupBy("model_id", "feature").agg(
        expr("count(*) AS n"),
        expr("avg(abs(contribution)) AS importance"),
        expr("min(contribution) AS min_contribution"),
        expr("max(contribution) AS max_contribution"),
        expr(
            f"IF({has_variance}, greatest(-1D, least(1D, {correlation})), NULL) AS direction"
        ),
    )
    # Each window partition has one row per feature.
    rank_window = Window.partitionBy("model_id").orderBy(desc("importance"), "feature")
    return summary.withColumn("position", row_number().over(rank_window))


def dependence_bins(contributions: DataFrame, bins: int = 20) -> DataFrame:
    """Aggregate contributions in equal-frequency bins of feature value. Ties share a bin; nulls go in bin 0."""
    keys = ["model_id", "feature"]
    per_value = contributions.groupBy(
        *keys, expr("coalesce(feature_value, double('-inf')) AS place")
    ).agg(
        expr("count(*) AS n"),
        expr("count(feature_value) AS known"),
        expr("sum(contribution) AS summed"),
        expr("min(contribution) AS lowest"),
        expr("max(contribution) AS highest"),
    )
    ranked = with_running_totals(
        storage.materialize(per_value), keys, "place", ["known"]
    )
    bin_sql = f"IF(known = 0, 0, int(1 + {bins} * (cum_known - known) DIV greatest(total_known, 1)))"
    return ranked.groupBy(*keys, expr(f"{bin_sql} AS bin")).agg(
        expr("sum(n) AS n"),
        expr("min(IF(known > 0, place, NULL)) AS min_value"),
        expr("max(IF(known > 0, place, NULL)) AS max_value"),
        expr("sum(summed) / sum(n) AS mean_contribution"),
        expr("min(lowest) AS min_contribution"),
        expr("max(highest) AS max_contribution"),
    )


def contribution_shifts(contributions: DataFrame, is_expected: Column) -> DataFrame:
    """Return the mean contributions of expected and actual rows, and their ``shift``, per model and feature.

    A model's shifts sum to the change in its mean margin, so they weight each feature's drift by its
    effect on the model. ``position`` ranks them by magnitude. Returns no rows if either side is empty.
    """
    means = contributions.groupBy("model_id", "feature").agg(
        avg(when(is_expected, col("contribution"))).alias("expected_mean"),
        avg(when(~is_expected, col("contribution"))).alias("actual_mean"),
    )
    shifts = means.withColumn("shift", expr("actual_mean - expected_mean")).filter(
        "shift IS NOT NULL"
    )
    # Each window partition has one row per feature.
    rank_window = Window.partitionBy("model_id").orderBy(
        F.abs("shift").desc(), "feature"
    )
    return shifts.withColumn("position", row_number().over(rank_window))


def interaction_strength(inputs: DataFrame, models: Sequence[StoredModel]) -> DataFrame:
    """Return the mean and maximum absolute interaction value per model and feature pair sharing a tree path."""
    explained, pairs = with_interactions(inputs, models)
    strengths = (
        explained.select(posexplode("interactions").alias("place", "interaction"))
        .groupBy("place")
        .agg(
            expr("count(*) AS n"),
            expr("avg(abs(interaction)) AS mean_abs_interaction"),
            expr("max(abs(interaction)) AS max_abs_interaction"),
        )
    )
    schema = "place int, model_id bigint, feature_a string, feature_b string"
    pair_lookup = storage.create_local_df(
        inputs.sparkSession, [(i, *pair) for i, pair in enumerate(pairs)], schema
    )
    return pair_lookup.join(strengths, "place").drop("place")


def adverse_action_reasons(
    inputs: DataFrame,
    model: StoredModel,
    key: str,
    threshold: float,
    max_reasons: int = 3,
) -> DataFrame:
    """Return the features that increase risk the most for each refused row, breaking ties by name.

    Approved rows are filtered out before contributions are computed, and features are ranked within each row.
    """
    refused = score(inputs, [model], inputs.columns).filter(
        col("probability") >= threshold
    )
    adverse_sql = f"filter(contributions, c -> c.contribution > {double(MIN_REASON_CONTRIBUTION)})"
    sorted_sql = f"sort_array(transform({adverse_sql}, c -> struct(-c.contribution AS relief, c.feature, c.feature_value)))"
    top_reasons = with_contributions(refused, [model]).selectExpr(
        key,
        "probability",
        f"posexplode(slice({sorted_sql}, 1, {max_reasons})) AS (place, reason)",
    )
    return top_reasons.selectExpr(
        key,
        "place + 1 AS reason_no",
        "reason.feature",
        "reason.feature_value",
        "-reason.relief AS contribution",
        "probability",
    )
