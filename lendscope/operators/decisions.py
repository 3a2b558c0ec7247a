"""Credit decisions from default probabilities, risk-based pricing, and decision audits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from lendscope import storage
from lendscope.functions.categories import BANDS, decision, gender_segment
from lendscope.functions.numeric import finite_or_null
from lendscope.operators.joins import lookup_join
from lendscope.operators.ordering import latest

# Numeric columns of the pricing terms table, in PricingPolicy field order, and the fallback loan purpose.
PRICING_TERMS = ("funding_cost", "operating_cost", "profit_margin", "lgd")
FALLBACK_PURPOSE = "OTHER"


@dataclass(frozen=True)
class PricingPolicy:
    """Annual costs, profit margin and loss given default, each a fraction given as a constant or a column."""

    funding_cost: float | Column = 0.03
    operating_cost: float | Column = 0.015
    profit_margin: float | Column = 0.02
    loss_given_default: float | Column = 0.45

    @property
    def required_return(self) -> float | Column:
        return self.funding_cost + self.operating_cost + self.profit_margin


def decide_applications(
    applications: DataFrame, latest_scores: DataFrame, threshold: float
) -> DataFrame:
    """Label each application 'approve', 'refuse' or 'unscored' using one model's latest scores."""
    scored = applications.select("application_id").join(
        latest_scores, "application_id", "left"
    )
    decision_col = coalesce(decision("score", threshold), lit("unscored"))
    return scored.select(
        "application_id",
        "score_id",
        col("score").alias("pd"),
        decision_col.alias("decision"),
    )


def price_loans(approved: DataFrame, policy: PricingPolicy) -> DataFrame:
    """Price loans from ``loan_amnt``, ``loan_int_rate`` and ``calibrated_pd``. Rates are in percent.

    ``offered_rate`` is the rate r at which a one-year loan's expected return, ``(1 - pd) * r - pd * lgd``,
    equals the required return. ``risk_premium`` is the part of that rate that covers defaults, and
    ``rate_gap`` is the offered rate minus the rate on the application.
    """
    pd = col("calibrated_pd")
    expected_loss_rate = pd * policy.loss_given_default
    offered_rate = 100 * try_divide(policy.required_return + expected_loss_rate, 1 - pd)
    amount = finite_or_null("loan_amnt")
    return approved.withColumns(
        {
            "offered_rate": offered_rate,
            "risk_premium": offered_rate - 100 * policy.required_return,
            "rate_gap": offered_rate - finite_or_null("loan_int_rate"),
            "expected_loss": expected_loss_rate
            * when(amount < 0, 0.0).otherwise(amount),
        }
    )


def price_by_purpose(approved: DataFrame, terms: DataFrame) -> DataFrame:
    """Apply :func:`price_loans` with the terms for each loan's ``loan_intent``, and add their ``terms_id``.

    Each purpose uses its latest revision whose four parameters are all in [0, 1]. Loans with no exact match on
    purpose fall back to the 'OTHER' terms. If those are also missing, the pricing columns are null.
    """
    valid_terms = terms.filter(
        " AND ".join(
            [
                "purpose IS NOT NULL",
                *(f"{name} BETWEEN 0 AND 1" for name in PRICING_TERMS),
            ]
        )
    )
    latest_terms = latest(valid_terms, ["purpose"], ["terms_id"]).select(
        "purpose", struct("terms_id", *PRICING_TERMS).alias("terms")
    )
    latest_terms = storage.materialize(latest_terms)
    loans = lookup_join(
        approved, latest_terms.toDF("loan_intent", "_own"), ["loan_intent"], "left"
    )
    fallback = (
        latest_terms.filter(col("purpose") == FALLBACK_PURPOSE)
        .select("terms.*")
        .first()
    )
    resolved_terms = (
        coalesce(col("_own")[name], lit(fallback and fallback[name]))
        for name in ("terms_id", *PRICING_TERMS)
    )
    terms_id, *policy_cols = resolved_terms
    return price_loans(
        loans.withColumn("terms_id", terms_id.cast("bigint")),
        PricingPolicy(*policy_cols),
    ).drop("_own")


def swap_sets(
    latest_scores: DataFrame,
    outcomes: DataFrame,
    champion: int | None,
    challengers: Sequence[int],
    threshold: float,
) -> DataFrame:
    """Return counts and default rates per challenger and decision pair, for applications both models scored."""
    model_scores = latest_scores.filter(col("model_id").isin(champion, *challengers))
    champion_score = F.max(when(col("model_id") == champion, col("score")))
    # Each window partition has one row per model.
    paired = model_scores.withColumn(
        "champion_score", champion_score.over(Window.partitionBy("application_id"))
    )
    swap_counts = (
        paired.filter(col("champion_score").isNotNull() & (col("model_id") != champion))
        .join(outcomes, "application_id", "left")
        .groupBy(
            col("model_id").alias("challenger_id"),
            decision("champion_score", threshold).alias("champion_decision"),
            decision("score", threshold).alias("challenger_decision"),
        )
        .agg(
            expr("count(*) AS n"),
            expr("count(label) AS n_known"),
            expr("count_if(label = 1) AS n_defaulted"),
        )
    )
    return swap_counts.selectExpr(
        "challenger_id",
        "champion_decision",
        "challenger_decision",
        "n",
        "n / sum(n) OVER (PARTITION BY challenger_id) AS share",
        "n_known",
        "n_defaulted",
        "try_divide(n_defaulted, n_known) AS default_rate",
    )


def bias_audit(
    latest_scores: DataFrame,
    applications: DataFrame,
    outcomes: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return the approval rate and the refusal rate among non-defaulters, per model and gender or age group."""
    attributes = {"gender": gender_segment(), "age_group": BANDS["age_group"].segment()}
    applicants = applications.withColumns(attributes).select(
        "application_id", *attributes
    )
    is_approved = col("score") < threshold
    is_good = col("label") == 0
    counts = {
        "n": F.count("*"),
        "approved": count_if(is_approved),
        "n_good": count_if(is_good),
        "good_refused": count_if(is_good & ~is_approved),
    }
    group_counts = (
        latest_scores.join(
            applicants.join(outcomes, "application_id", "left"), "application_id"
        )
        .groupBy("model_id", *attributes)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .unpivot(["model_id", *counts], list(attributes), "attribute", "group_name")
        .groupBy("model_id", "attribute", "group_name")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    attribute_window = "OVER (PARTITION BY model_id, attribute)"
    return group_counts.selectExpr(
        "model_id",
        "attribute",
        "group_name",
        "n",
        "approved / n AS approval_rate",
        f"try_divide(approved / n, sum(approved) {attribute_window} / sum(n) {attribute_window}) AS relative_rate",
        "n_good",
        "try_divide(good_refused, n_good) AS good_refused_rate",
    )
