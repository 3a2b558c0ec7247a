"""Expected loss (PD x LGD x EAD) using the default probability as of each reporting date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    last,
    lit,
    struct,
    try_divide,
    when,
)

from lendscope.functions.categories import SUBTOTAL
from lendscope.functions.numeric import is_finite
from lendscope.functions.periods import day_of
from lendscope.operators.scores import LOG_ORDER, is_valid_score


def compute_expected_losses(exposures: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per loan and ``as_of_date`` with ``pd``, ``lgd``, ``ead`` and ``expected_loss``.

    ``scores`` is one model's score log. A negative (overpaid) ``ead`` is clipped to 0. The loss is null if
    ``lgd`` is outside [0, 1], ``ead`` is not finite, or there is no score on or before the date.

    The as-of join unions scores and exposures into one row per loan and day. Repeated scores are
    aggregated before the shuffle, so each window partition is bounded by the number of days.
    """
    valid_scores = scores.filter(is_valid_score()).select(
        "application_id",
        day_of("scored_ts").alias("as_of_date"),
        struct(*LOG_ORDER, "score").alias("logged"),
    )
    cleaned_exposures = exposures.select(
        "application_id",
        "as_of_date",
        lit(True).alias("reported"),
        when(col("lgd").between(0.0, 1.0), col("lgd")).alias("lgd"),
        when(is_finite("ead"), greatest("ead", lit(0.0))).alias("ead"),
    )
    daily = (
        cleaned_exposures.unionByName(valid_scores, allowMissingColumns=True)
        .groupBy("application_id", "as_of_date")
        .agg(
            *(F.max(name).alias(name) for name in ("logged", "reported", "lgd", "ead"))
        )
    )
    as_of_window = (
        Window.partitionBy("application_id")
        .orderBy("as_of_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = daily.withColumn(
        "pd", last("logged.score", ignorenulls=True).over(as_of_window)
    )
    return forward_filled.filter("reported").selectExpr(
        "application_id",
        "as_of_date",
        "pd",
        "lgd",
        "ead",
        "pd * lgd * ead AS expected_loss",
    )


def roll_up_losses(losses: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Roll up losses by date and ``segments`` (non-null string columns), labelling subtotals 'ALL'.

    Exposure and loss totals include only rows with a non-null expected loss.
    """
    keys = ["as_of_date", *segments]
    segment_totals = losses.groupBy(*keys).agg(
        expr("count(*) AS n"),
        expr("count(expected_loss) AS n_valued"),
        expr("sum(IF(expected_loss IS NULL, 0D, ead)) AS total_ead"),
        expr("sum(coalesce(expected_loss, 0D)) AS expected_loss"),
    )
    grouping_sets = [keys[:depth] for depth in range(1, len(keys) + 1)]
    totals = segment_totals.groupingSets(grouping_sets, *keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n", "n_valued", "total_ead", "expected_loss")
        )
    )
    loss_rate = try_divide("expected_loss", "total_ead")
    return totals.fillna(SUBTOTAL, list(segments)).withColumn("loss_rate", loss_rate)
