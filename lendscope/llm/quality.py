"""Quality filters with cutoffs calibrated to bound false rejections (Learn then Test; Angelopoulos et al., 2021).

Each rule has a nominal limit. A stratum's candidate cutoffs are these limits times 2 ** (level / 4), for a fixed
range of levels. An exact binomial test on the stratum's labelled good documents checks whether each candidate's
rejection rate is below the allowed rate. The candidates are nested, so testing them from lenient to strict uses no
extra error budget, and the budget is split across strata (Bonferroni correction). The guarantee therefore holds for
all certified candidates simultaneously, and the one with the fewest misclassifications is selected.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    min_by,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lendscope import storage
from lendscope.llm import binomial
from lendscope.llm.frames import (
    attach,
    to_utf8_bytes,
    arrow_row_udf,
    unused_column_prefix,
    with_struct_fields,
)
from lendscope.llm.shingles import window_hashes


class Rule(NamedTuple):
    """A SQL expression over the :func:`with_text_stats` columns (higher is worse) and its nominal limit."""

    name: str
    signal: str
    limit: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.2),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    Rule("word_length", "try_divide(word_chars, n_words)", 10.0),
)

# Base rules, applied without calibration.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Bytes excluded from the word character count: whitespace and UTF-8 continuation bytes.
IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Candidate cutoffs range from 0.25 to 16 times the nominal limits.
LEVELS_PER_DOUBLING = 4
STRICTEST_LEVEL, MILDEST_LEVEL = -8, 16

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


def with_text_stats(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Add :data:`COUNT_COLUMNS`, ``text_hash`` and ``base_failed``, computed over each full text.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. A word is repeated if it is
    in a five-word window that occurs at least twice. A text fails the base rules if it has fewer than 10 words
    or over 20% repeated words. Null and empty texts get all-zero counts and fail.
    """
    stats_udf = arrow_row_udf(
        _compute_text_stats,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>",
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    stats_df = with_struct_fields(documents, stats_udf(to_utf8_bytes(text)))
    return stats_df.withColumns(
        {"text_hash": xxhash64(text), "base_failed": base_failed}
    )


def certify_cutoffs(
    holdout: DataFrame,
    *,
    stratum: str = "lang",
    label: str = "quality",
    risk: float = 0.05,
    error: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate and materialize cutoffs per ``stratum`` from documents with text stats, labelled 1 (good) or 0 (bad).

    With probability ``1 - error``, the cutoffs in every stratum reject at most ``risk`` of the good documents
    that pass the base rules. Each row has the ``level``, a ``<rule>_cutoff`` per rule, the counts used in the test,
    and ``risk_bound``, the exact upper bound on that rejection rate. Strata with too few good labels are omitted.

    Null is treated as a separate stratum. Duplicate texts count once because they are not independent samples.
    Labels other than 0 and 1 are ignored. Ties are broken in favour of the most lenient level.
    """
    if not (0 < risk < 1 and 0 < error < 1):
        raise ValueError("risk and error must lie strictly between 0 and 1")
    eligible_df = holdout.filter(~col("base_failed") & col(label).isin(0, 1))
    samples = eligible_df.select(
        stratum, "text_hash", col(label) == 1, _lowest_passed_level(rules)
    )
    grouped = (
        samples.toDF("stratum", "text_hash", "good", "passes")
        .distinct()
        .groupBy("stratum", "good", "passes")
    )
    levels = explode(sequence(lit(STRICTEST_LEVEL), lit(MILDEST_LEVEL)))
    candidates = storage.materialize(
        grouped.count()
        .withColumn("level", levels)
        .groupBy("stratum", "level")
        .agg(
            expr("sum(if(good, count, 0)) AS n_good"),
            expr("sum(if(good AND passes > level, count, 0)) AS n_good_rejected"),
            expr("sum(if(NOT good AND passes <= level, count, 0)) AS n_bad_kept"),
        )
    )
    stratum_alpha = error / max(
        candidates.filter(col("level") == MILDEST_LEVEL).count(), 1
    )
    bound_udf = arrow_row_udf(
        lambda n_rejected, n_good: binomial.upper_bound(
            n_rejected, n_good, stratum_alpha
        ),
        "double",
    )
    bounds_df = candidates.withColumn(
        "risk_bound", bound_udf("n_good_rejected", "n_good")
    )
    sort_key = struct(expr("n_good_rejected + n_bad_kept"), -col("level"))
    best = min_by(struct(*bounds_df.columns), sort_key).alias("best")
    selected_df = (
        bounds_df.filter(col("risk_bound") <= risk)
        .groupBy("stratum")
        .agg(best)
        .select("best.*")
    )
    scale = F.pow(lit(2), col("level") / LEVELS_PER_DOUBLING)
    return storage.materialize(
        selected_df.withColumns(
            {f"{rule.name}_cutoff": rule.limit * scale for rule in rules}
        )
    )


def apply_cutoffs(
    stats_df: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` (the rules whose cutoff a document exceeds) and the ``kept`` flag.

    A document is kept if it passes both the calibrated and the base rules. A value equal to the cutoff passes, and
    only the base rules apply in a stratum without cutoffs. Duplicate rows get the same result.
    """
    level_col = unused_column_prefix(stats_df)
    joined_df = attach(
        stats_df,
        cutoffs.select("stratum", col("level").alias(level_col)),
        stratum=col(stratum),
    )
    failures = [
        when(_lowest_passed_level([rule]) > col(level_col), rule.name) for rule in rules
    ]
    flagged_df = joined_df.withColumn(
        "failed_rules", array_compact(array(*failures))
    ).drop(level_col)
    return flagged_df.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _lowest_passed_level(rules: Sequence[Rule]) -> Column:
    levels = [
        ceil(LEVELS_PER_DOUBLING * log2(expr(rule.signal) / rule.limit) - 1e-9)
        for rule in rules
    ]
    return least(greatest(lit(STRICTEST_LEVEL), *levels), lit(MILDEST_LEVEL + 1))


def _compute_text_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, IGNORED_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, CAPITALS)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    hashes = window_hashes(words, REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    return (
        np.count_nonzero(
            np.convolve(np.isin(hashes, duplicates), np.ones(REPEAT_WINDOW))
        )
        if len(duplicates)
        else 0
    )
