"""Resample sources to target sizes by entropy balancing (Hainmueller, 2012), using only built-in functions.

Among all sampling rates (expected copies per document) that meet each source's target word count without exceeding
the cap, the mix uses those that minimise relative entropy to one copy per document. They have the form
``min(cap, exp(multiplier * size))``, with one multiplier per source. The multipliers minimise the convex dual, whose
gradient and Hessian are sums over the documents; each Newton step is one grouped aggregation. The rates are then
rounded to whole copies by Pareto order sampling (Rosen, 1997), which meets a target to within half a document.

Sources are never collected to the driver, so there can be any number of them. Null is treated as a separate source.
A document with no words gets one copy. Rows with the same source, id and size get the same number of copies. Sums
use decimals and random draws are hash-based, so the result is deterministic regardless of partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lendscope import storage
from lendscope.functions.sql import array_of
from lendscope.llm.frames import attach, materialize_with_metrics, unused_column_prefix
from lendscope.operators import ordering

# The solver converges when every source's expected word count is within this relative tolerance of its target.
TOLERANCE = 1e-4
MAX_ITERATIONS = 100

# Bins per unit of priority in each pass of the coarse-to-fine search for a source's rounding cutoff.
RESOLUTIONS = (2**3, 2**13, 2**43)
MAX_PRIORITY = 30


def word_count(text: str | Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def source_sizes(
    sized_df: DataFrame, *, source: str = "source", size: str = "size"
) -> DataFrame:
    """Return the total size of each ``source`` as ``source_size``."""
    return sized_df.groupBy(col(source).alias("source")).agg(
        zeroifnull(F.sum(size)).alias("source_size")
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by assigning ``weights`` round-robin to sources sorted by code point, nulls last."""
    numbered = ordering.with_row_numbers(sources, [], [asc_nulls_last("source")])
    weight = array_of(weights, "double")[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))


def with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by allocating ``total_share`` times the total word count by ``weight``.

    Targets are capped at ``max_copies`` times the source's size, and the excess is redistributed to the other
    sources by weight. A source with a null or non-positive weight gets a target of 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = max_copies * col("source_size")
    sources = storage.materialize(sources)
    # Water-filling: each capped source raises the words per unit of weight. Repeat until no more sources hit the cap.
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        remaining = total_share * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        n_capped, next_level = sources.agg(
            count_if(is_capped), try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if n_capped == prev_n_capped or next_level is None:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, next_level)
        prev_n_capped = n_capped


@dataclass(frozen=True)
class Mixer:
    """Plans and applies a source mix over rows that have an id, a source and a ``size``.

    ``length_tilt`` is the exponent on the size in the rate formula. At 1 the entropy weights all documents equally,
    so the rates of long documents change most. At 0 it weights all words equally, so the rate is uniform per source.
    """

    max_copies: int = 2
    length_tilt: float = 1.0
    seed: int = 0
    key: str = "doc_id"
    source: str = "source"
    size: str = "size"

    def plan(self, sized_df: DataFrame, targets: DataFrame) -> DataFrame:
        """Add a ``multiplier`` and a rounding ``cut`` to ``targets`` (``source``, ``source_size``, ``target``).

        ``sized_df`` is scanned several times, so it should be materialized and exclude the text column.
        """
        documents = (
            sized_df.select(self.key, self.source, self.size)
            .toDF("id", "source", "size")
            .filter("size > 0")
        )
        targets = storage.materialize(targets.select("source", "source_size", "target"))
        size_counts = storage.materialize(
            documents.groupBy("source", "size").agg(count("*").alias("n"))
        )
        multipliers = self._solve_dual(size_counts, targets)
        cutoffs = self._rounding_cuts(
            attach(documents, multipliers, "inner", source=col("source"))
        )
        plan_df = attach(
            targets, multipliers.select("source", "multiplier"), source=col("source")
        )
        return storage.materialize(attach(plan_df, cutoffs, source=col("source")))

    def apply(self, sized_df: DataFrame, plan: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``rate``, ``copies`` and ``taken`` (words across all copies) to each row.

        Sources missing from the plan are not resampled.
        """
        joined_df, plan_col = self._planned(sized_df, plan)
        copies = self._copies(col(plan_col))
        new_columns = {
            field: col(plan_col)[field] for field in ("source_size", "target")
        }
        new_columns["rate"] = self._rate(col(plan_col)["multiplier"], col(self.size))
        return joined_df.withColumns(
            new_columns | {"copies": copies, "taken": copies * zeroifnull(self.size)}
        ).drop(plan_col)

    def repeat(self, sized_df: DataFrame, plan: DataFrame) -> DataFrame:
        """Return the resampled data, with one row per copy, numbered from 1 in ``copy``."""
        joined_df, plan_col = self._planned(sized_df, plan)
        copy_numbers = F.slice(
            sequence(lit(1), lit(self.max_copies)), 1, self._copies(col(plan_col))
        )
        return joined_df.withColumn("copy", explode(copy_numbers)).drop(plan_col)

    def _planned(self, sized_df: DataFrame, plan: DataFrame) -> tuple[DataFrame, str]:
        plan_col = unused_column_prefix(sized_df)
        return (
            attach(
                sized_df,
                plan.select("source", struct("*").alias(plan_col)),
                source=col(self.source),
            ),
            plan_col,
        )

    def _copies(self, plan: Column) -> Column:
        rate = self._rate(plan["multiplier"], col(self.size))
        priority_bin = floor(
            self._priority(rate, col(self.key), col(self.size)) * RESOLUTIONS[-1]
        )
        return (floor(rate) + when(priority_bin <= plan["cut"], 1).otherwise(0)).cast(
            "int"
        )

    def _rate(self, multiplier: Column, size: Column) -> Column:
        exponent = when(size > 0, multiplier * F.pow(size, self.length_tilt))
        return least(lit(float(self.max_copies)), exp(zeroifnull(exponent)))

    def _priority(self, rate: Column, key: Column, size: Column) -> Column:
        """Return ``logit(uniform draw) - logit(rate % 1)``, or null for an integer rate. Lowest is sampled first."""
        draw = (pmod(xxhash64(key, size, lit(self.seed)), lit(1 << 50)) + 0.5) / (
            1 << 50
        )
        priority = log(draw / (1 - draw)) + log1p(-(rate % 1)) - log(rate % 1)
        return when(priority > MAX_PRIORITY, MAX_PRIORITY + draw).otherwise(priority)

    def _solve_dual(self, size_counts: DataFrame, targets: DataFrame) -> DataFrame:
        """Compute the ``goal`` in words and the ``multiplier`` per ``source``, from counts ``n`` by source and size.

        Each document belongs to one source, so the Hessian is diagonal. A Newton step that would leave the
        bracketing interval falls back to the geometric mean of its bounds.
        """
        n_words = col("n") * col("size")
        feature = F.pow("size", self.length_tilt)
        rate = self._rate(col("multiplier"), col("size"))
        not_converged = expr(f"abs(gradient) > {TOLERANCE} * goal + 0.001")
        state = self._starting_point(size_counts, targets)
        for _ in range(MAX_ITERATIONS):
            derivatives = attach(
                size_counts, state, "inner", source=col("source")
            ).groupBy(*state.columns)
            derivatives = derivatives.agg(
                (_exact_sum(n_words * rate) - col("goal")).alias("gradient"),
                _exact_sum(
                    when(rate < self.max_copies, n_words * rate * feature)
                ).alias("hessian"),
            )
            bracketed = derivatives.withColumns(
                {
                    "low": expr("if(gradient < 0, multiplier, low)"),
                    "high": expr("if(gradient > 0, multiplier, high)"),
                    "newton": expr("multiplier - try_divide(gradient, hessian)"),
                }
            )
            next_multiplier = expr(
                "if(newton > low AND newton < high, newton, sign(low) * sqrt(low * high))"
            )
            updated = bracketed.withColumn(
                "multiplier",
                when(not_converged, next_multiplier).otherwise(col("multiplier")),
            )
            materialized, metrics = materialize_with_metrics(
                updated, n_unmet=count_if(not_converged)
            )
            state = materialized.select(*state.columns)
            if not metrics["n_unmet"]:
                return state.select("source", "goal", "multiplier")
        raise RuntimeError(
            f"the mix has not converged after {MAX_ITERATIONS} iterations"
        )

    def _starting_point(self, size_counts: DataFrame, targets: DataFrame) -> DataFrame:
        """Bracket the solution by the multipliers that give the longest and shortest documents the mean rate."""
        size_stats = size_counts.groupBy("source").agg(
            expr("sum(n * size) AS words"),
            F.pow(F.min("size"), self.length_tilt).alias("least"),
            F.pow(F.max("size"), self.length_tilt).alias("most"),
            F.pow(expr("sum(n * size) / sum(n)"), self.length_tilt).alias("usual"),
        )
        goal = least(
            greatest("target", lit(0.001)), self.max_copies * col("words")
        ).cast("double")
        log_rate = log(goal / col("words"))
        is_capped = goal >= self.max_copies * col("words")
        initial_guess = when(
            is_capped, math.log(2 * self.max_copies) / col("least")
        ).otherwise(log_rate / col("usual"))
        bounds = (log_rate / col("most"), log_rate / col("least"))
        state = attach(
            targets, storage.materialize(size_stats), "inner", source=col("source")
        )
        state = state.select(
            "source", goal, initial_guess, least(*bounds), greatest(*bounds)
        )
        return storage.materialize(
            state.toDF("source", "goal", "multiplier", "low", "high")
        )

    def _rounding_cuts(self, documents: DataFrame) -> DataFrame:
        """Find the priority ``cut`` per ``source`` up to which adding one copy per document best meets the goal.

        Each pass sums word counts by priority bin and refines only the bin in which the goal is reached, which
        avoids sorting a source's documents.
        """
        rate = self._rate(col("multiplier"), col("size"))
        shortfall = F.max("goal") - F.sum(floor(rate) * col("size"))
        state = storage.materialize(
            documents.groupBy("source")
            .agg(shortfall.alias("owed"))
            .withColumn("bin", lit(0))
        )
        priorities = documents.select(
            "source",
            "size",
            self._priority(rate, col("id"), col("size")).alias("priority"),
        )
        for coarse, fine in zip((0, *RESOLUTIONS), RESOLUTIONS):
            candidates = attach(
                priorities, state, "inner", source=col("source")
            ).filter(f"floor(priority * {coarse}) = bin")
            bins = candidates.groupBy(
                "source", "owed", floor(col("priority") * fine).alias("bin")
            )
            preceding_words = F.sum("words").over(
                Window.partitionBy("source").orderBy("bin")
            ) - col("words")
            residuals = bins.agg(F.sum("size").alias("words")).withColumn(
                "owed", col("owed") - preceding_words
            )
            cutoff_bins = (
                residuals.filter("owed >= 0")
                .groupBy("source")
                .agg(F.max(struct("bin", "owed", "words")).alias("last"))
            )
            state = storage.materialize(cutoff_bins.select("source", "last.*"))
        return state.selectExpr("source", "if(2 * owed >= words, bin, bin - 1) AS cut")


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(36, 6)")).cast("double")
