"""Pairwise and champion/challenger model comparisons, on the applications scored by all compared models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
)

from lendscope import storage
from lendscope.functions.numeric import squared_error
from lendscope.functions.sql import widen_count
from lendscope.operators.lift import riskiest_first
from lendscope.operators.ranking import ranking_metrics


@dataclass(frozen=True)
class ChampionResult:
    """AUC per candidate model and the winning model ID. Both are empty if no comparison was possible."""

    auc: Mapping[int, float]
    winner: int | None


def compare_model_pairs(df: DataFrame, top_percent: int = 10) -> DataFrame:
    """Compare each pair of models by AUC, Brier score and top capture rate on the applications both scored.

    The top capture rate is the fraction of positives in the riskiest ``top_percent`` of applications. Each
    application has one row per model, so the work per application is bounded by the number of models.
    """
    paired_df = df.select(
        "application_id",
        "model_id",
        "score",
        "label",
        collect_list("model_id")
        .over(Window.partitionBy("application_id"))
        .alias("models"),
    ).withColumn("rival_id", explode(array_remove("models", col("model_id"))))
    keys = ["model_id", "rival_id"]
    score_groups_df = (
        riskiest_first(paired_df, keys)
        .groupBy(*keys, "score")
        .agg(
            expr("count(*) AS n"),
            expr("sum(label) AS positives"),
            expr(
                "min(group_size - position) + max(group_size - position) AS twice_rank"
            ),
            expr(
                f"count_if(label = 1 AND 100 * (position - 1) < {top_percent} * group_size) AS on_top"
            ),
            F.sum(squared_error("score", "label")).alias("squared_error"),
        )
    )
    # Mann-Whitney U: the sum of the positives' ascending ranks, minus the number of positive-positive pairs.
    twice_u_sql = (
        f"sum({widen_count('positives')} * {widen_count('twice_rank')})"
        f" - {widen_count('sum(positives)')} * {widen_count('sum(positives) - 1')}"
    )
    metrics_df = score_groups_df.groupBy(*keys).agg(
        expr("sum(n) AS n"),
        expr("sum(positives) AS positives"),
        expr(
            f"try_divide(double({twice_u_sql}), 2D * sum(positives) * sum(n - positives)) AS auc"
        ),
        expr("sum(squared_error) / sum(n) AS brier"),
        expr("try_divide(sum(on_top), sum(positives)) AS top_capture"),
    )
    pairs = metrics_df.groupBy(
        least(*keys).alias("model_a"),
        greatest(*keys).alias("model_b"),
        "n",
        "positives",
    )
    comparison_df = pairs.agg(
        *(
            expr(
                f"max(IF(model_id {comparison} rival_id, {metric}, NULL)) AS {metric}_{suffix}"
            )
            for metric in ("auc", "brier", "top_capture")
            for suffix, comparison in (("a", "<"), ("b", ">"))
        )
    )
    better_model = expr(
        "CASE WHEN auc_a > auc_b THEN model_a WHEN auc_b > auc_a THEN model_b END"
    )
    return comparison_df.withColumn("better_model", better_model)


def select_champion(
    df: DataFrame, champion: int | None, challengers: Sequence[int]
) -> ChampionResult:
    """Compare the champion and any challengers that have scores by AUC on the applications they all scored.

    The highest AUC wins; ties go to the champion, then to the lowest model ID.
    """
    champion_ids = set() if champion is None else {champion}
    model_ids = [*champion_ids, *challengers]
    scores_df = storage.materialize(
        df.filter(col("model_id").isin(model_ids)).select(
            "model_id", "application_id", "score", "label"
        )
    )
    models_with_scores = storage.collect_bounded(
        scores_df.select("model_id").distinct(), len(model_ids), "contenders"
    )
    candidate_ids = champion_ids | {row.model_id for row in models_with_scores}

    model_count = count("*").over(Window.partitionBy("application_id"))
    shared_df = scores_df.withColumn("scorers", model_count).filter(
        col("scorers") == len(candidate_ids)
    )
    auc_df = (
        ranking_metrics(shared_df, ["model_id"])
        .select("model_id", "auc")
        .filter("auc IS NOT NULL")
    )
    auc_by_model = dict(
        storage.collect_bounded(auc_df, len(candidate_ids), "contenders")
    )
    winner = max(
        auc_by_model,
        key=lambda model: (auc_by_model[model], model == champion, -model),
        default=None,
    )
    return ChampionResult(auc_by_model, winner)
