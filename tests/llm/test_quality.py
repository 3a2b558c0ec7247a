"""Tests for text quality metrics against a reference implementation, and for the cutoffs' statistical guarantee."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from lendscope import storage
from lendscope.llm import binomial, quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        len(words) < 10 or 5 * n_repeat_words > len(words),
    )


def create_metrics_df(spark, cases):
    """Create a metrics DataFrame for 1,000-word documents from ``(stratum, label, n_symbols)`` tuples."""
    rows = [(*case, i) for i, case in enumerate(cases)]
    df = storage.create_local_df(
        spark, rows, "lang string, quality int, n_symbols bigint, text_hash bigint"
    )
    constant_metrics = {
        "n_words": 1000,
        "word_chars": 2000,
        "n_capitals": 0,
        "n_lines": 1,
        "n_dup_lines": 0,
        "base_failed": False,
    }
    return df.withColumns(
        {name: lit(value) for name, value in constant_metrics.items()}
    )


@pytest.mark.parametrize(
    ("successes", "trials", "rate"),
    [(0, 59, 0.05), (3, 40, 0.3), (420, 900, 0.5), (30, 60, 0.1)],
)
def test_binomial_tails_and_bounds_are_exact(successes, trials, rate):
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(successes + 1)
    )
    assert binomial.lower_tail(successes, trials, rate) == pytest.approx(
        tail, rel=1e-10
    )
    assert binomial.lower_tail(
        successes, trials, binomial.upper_bound(successes, trials, 0.01)
    ) == pytest.approx(0.01)


def test_text_stats_match_reference_implementation(spark):
    repeat_template = "a b c d e {} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\na \na\r\n#*$%&|<>!",
        repeat_template.format(generate_text(1, 40)),
        repeat_template.format(generate_text(1, 39)),
    ]
    stats_df = quality.with_text_stats(
        with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    )
    assert collect_sorted_rows(stats_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (n, *compute_expected_counts(text)) for n, text in enumerate(texts)
    ]
    assert_columns_unchanged(stats_df, but=["text_hash"])


def test_selects_best_certifiable_cutoff_per_stratum(spark):
    cases = [("prose", 1, 10)] * 200 + [("prose", 0, 110)] * 50
    # Rejecting the bad rows here would minimize total errors, but also reject 10% of the good rows.
    cases += (
        [(None, 1, 10)] * 180
        + [(None, 1, 400)] * 20
        + [(None, 0, 110)] * 50
        + [(None, 0, 410)]
    )
    cases += [("rare", 1, 10)] * 20 + [
        ("rare", 0, 900),
        ("rare", None, 10),
        ("rare", 7, 10),
    ]
    holdout = with_conflicting_columns(create_metrics_df(spark, cases))
    cutoffs = quality.certify_cutoffs(holdout)
    assert collect_sorted_rows(
        cutoffs, "stratum", "symbols_cutoff", "n_good_rejected"
    ) == [(None, 0.4, 0), ("prose", 0.1, 0)]
    assert cutoffs.first().risk_bound == pytest.approx(1 - (0.05 / 3) ** (1 / 200))
    result_df = quality.apply_cutoffs(holdout, cutoffs)
    rejected_df = (
        result_df.filter("NOT kept")
        .select("lang", "n_symbols", "failed_rules")
        .distinct()
    )
    assert collect_sorted_rows(rejected_df) == [
        (None, 410, ["symbols"]),
        ("prose", 110, ["symbols"]),
    ]
    assert_columns_unchanged(result_df, but=["text_hash"])


def test_more_strata_require_more_labels_and_duplicates_do_not_count(spark):
    single_stratum_df = create_metrics_df(spark, [("en", 1, 0)] * 59)
    assert quality.certify_cutoffs(single_stratum_df).count() == 1
    assert quality.certify_cutoffs(
        single_stratum_df.union(single_stratum_df).union(
            create_metrics_df(spark, [("de", 1, 0)])
        )
    ).isEmpty()


def test_handles_empty_input(spark):
    empty_df = quality.with_text_stats(create_documents_df(spark, [])).withColumn(
        "quality", lit(1)
    )
    assert quality.apply_cutoffs(empty_df, quality.certify_cutoffs(empty_df)).isEmpty()
