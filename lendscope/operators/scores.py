"""From the raw score log to cases: a model's latest valid score for a loan, with how that loan ended."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from lendscope.operators.ordering import latest

LOG_ORDER = ("scored_ts", "score_id")


def is_valid_score() -> Column:
    """True for a probability; NaN sorts above 1 and so fails the test."""
    return col("score").between(0.0, 1.0)


def latest_scores(scores: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Each model's latest valid score per application, and per the further columns ``per``."""
    return latest(
        scores.filter(is_valid_score()), ["application_id", "model_id", *per], LOG_ORDER
    )


def known_outcomes(outcomes: DataFrame, positive: int = 1) -> DataFrame:
    """The loans that were repaid or defaulted; ``label`` is 1 where ``defaulted`` equals ``positive``."""
    if positive not in (0, 1):
        raise ValueError(f"the positive label must be 0 or 1, not {positive}")
    settled = outcomes.filter("defaulted IN (0, 1)")
    return settled.withColumn("label", expr(f"int(defaulted = {positive})")).drop(
        "defaulted"
    )


def scored_cases(
    scores: DataFrame, outcomes: DataFrame, positive: int = 1
) -> DataFrame:
    """The latest scores of loans with a known outcome. By now a loan has one row per model at most."""
    return latest_scores(scores).join(
        known_outcomes(outcomes, positive), "application_id"
    )


def count_score_outcomes(
    scores: DataFrame, outcomes: DataFrame, positive: int = 1
) -> DataFrame:
    """Per model and latest score: its ``positives`` and ``negatives``, and what did not become a case.

    ``n_unsettled`` counts the latest scores without a known outcome, and ``n_invalid`` the logged scores of the
    same applications that are no probability. All come from one scan of the log.
    """
    last = F.max(when(is_valid_score(), struct(*LOG_ORDER, "score")))["score"].alias(
        "score"
    )
    invalid = (count("*") - count_if(is_valid_score())).alias("n_invalid")
    current = scores.groupBy("application_id", "model_id").agg(last, invalid)
    return (
        current.join(known_outcomes(outcomes, positive), "application_id", "left")
        .groupBy("model_id", "score")
        .agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label = 0) AS negatives"),
            expr("count_if(label IS NULL AND score IS NOT NULL) AS n_unsettled"),
            expr("sum(n_invalid) AS n_invalid"),
        )
    )
