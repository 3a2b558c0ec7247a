"""Test the label model on simulated votes and the classifier on held-out texts. All toxic examples are synthetic."""

import numpy as np
import pytest

from lendscope import storage
from lendscope.llm.label_model import LabelModel
from lendscope.llm.toxicity import train_toxicity
from lendscope.llm.voters import LABELING_FUNCTIONS, VoteEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

KNOWN_TOXIC_WORDS = ("idiot", "stupid", "scum", "moron", "pathetic", "trash")
SYNTHETIC_TOXIC_WORDS = ("grolka", "zhurp", "vexnit", "quarb")


def generate_corpus(
    toxic_words: tuple[str, ...], start: int, stop: int
) -> list[tuple[int, str]]:
    """Generate ``(doc_id, text)`` rows in which every fifth text contains two of the toxic words."""
    return [
        (
            n,
            generate_text(n, 40)
            + (
                f" {toxic_words[n % len(toxic_words)]}, {toxic_words[(n + 1) % len(toxic_words)].upper()}"
                if n % 5 == 0
                else ""
            ),
        )
        for n in range(start, stop)
    ]


def get_flagged_ids(spark, model, rows) -> list[int]:
    scores = collect_sorted_rows(
        create_documents_df(spark, rows).select("doc_id", model.score())
    )
    assert all(0 <= score <= 1 for _, score in scores)
    return [doc_id for doc_id, score in scores if score >= 0.5]


def test_label_model_estimates_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5, 0.3], [0.02, 0.05, 0.1, 0.02, 0.15]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)[
        :, [0, 1, 2, 3, 4, 4]
    ]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, patterns.mean(axis=1), np.full(len(counts), np.nan)
    )
    assert model.accuracies() == pytest.approx(
        [true_labels[column == 1].mean() for column in votes.T], abs=0.03
    )
    assert (
        model.correlations()[:, 4, 5].min() > 0.99
        and abs(model.correlations()[:, 0, 1]).max() < 0.05
    )
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.05 and independent_posterior > 0.8


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (
            "Shut up, you IDIOT!!",
            {"dismissal", "name_calling", "shouting", "exclamations"},
        ),
        ("I will hurt you, b*tch", {"threat", "masked_profanity"}),
        ("It will not hurt you to shut the door!", set()),
    ],
)
def test_labeling_functions(text, names):
    assert {
        lf.name
        for bit, lf in enumerate(LABELING_FUNCTIONS)
        if VoteEncoder(LABELING_FUNCTIONS)(text) >> bit & 1
    } == names


def test_classifier_learns_from_weak_supervision_alone(spark):
    model = train_toxicity(
        create_documents_df(spark, generate_corpus(KNOWN_TOXIC_WORDS, 0, 600))
    )
    assert get_flagged_ids(
        spark, model, generate_corpus(KNOWN_TOXIC_WORDS, 600, 700)
    ) == [*range(600, 700, 5)]


def test_classifier_learns_out_of_lexicon_words_from_few_labels(spark, any_size):
    rows = [
        *generate_corpus(SYNTHETIC_TOXIC_WORDS, 0, 600),
        *[(0, "zhurp grolka")] * 50,
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(200)),
        (1, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 9),
        (10**6, 1),
    ]
    labels = storage.create_local_df(spark, label_rows, "doc_id bigint, toxic int")
    model = train_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows)),
        labels,
        max_training_rows=300,
    )
    long_toxic_row = (1, generate_text(1, 20_000) + " vexnit quarb")
    held_out = [
        *generate_corpus(SYNTHETIC_TOXIC_WORDS, 600, 700),
        *enumerate(EDGE_CASE_TEXTS, 1000),
        long_toxic_row,
    ]
    assert get_flagged_ids(spark, model, held_out) == [1, *range(600, 700, 5)]


@pytest.mark.parametrize(
    ("abuse", "labelled"), [(SYNTHETIC_TOXIC_WORDS, True), (KNOWN_TOXIC_WORDS, False)]
)
def test_near_duplicates_of_long_toxic_text_do_not_mask_other_toxic_words(
    spark, abuse, labelled
):
    long_text = " ".join(
        [
            generate_text(1000, 300),
            *(f"{n}word" for n in range(2500)),
            "bastard vermin loser",
        ]
    )
    near_duplicates = [
        (n, apply_random_edits(long_text, n, 5)) for n in range(1000, 1300)
    ]
    rows = [*generate_corpus(abuse, 0, 600), *near_duplicates]
    label_rows = [(n, int(n % 5 == 0 or n >= 1000)) for n, _ in rows if n % 3]
    labels = (
        storage.create_local_df(spark, label_rows, "doc_id bigint, toxic int")
        if labelled
        else None
    )
    model = train_toxicity(create_documents_df(spark, rows), labels)
    held_out = [
        *generate_corpus(abuse, 600, 700),
        (2000, apply_random_edits(long_text, 2000, 5)),
    ]
    assert get_flagged_ids(spark, model, held_out) == [*range(600, 700, 5), 2000]


def test_classifier_learns_large_toxic_vocabulary_and_rare_lexicon_word(spark):
    toxic_words = [f"z{n:03x}" for n in range(2100)]
    toxic_suffixes = [*toxic_words * 3, "trottel", "trottel"]
    rows = [
        (n, f"{generate_text(n, 12)} {suffix}")
        for n, suffix in enumerate([*toxic_suffixes, *[""] * 9000])
    ]
    labels = storage.create_local_df(
        spark,
        [(n, int(n < len(toxic_suffixes))) for n, _ in rows],
        "doc_id bigint, toxic int",
    )
    model = train_toxicity(create_documents_df(spark, rows), labels)
    assert get_flagged_ids(
        spark, model, enumerate([*toxic_words, "trottel", generate_text(1, 40)])
    ) == [*range(2101)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "a calm text")]])
def test_non_toxic_corpus_gives_low_scores(spark, rows):
    model = train_toxicity(
        create_documents_df(spark, rows),
        storage.create_local_df(spark, [], "doc_id bigint, toxic int"),
    )
    assert (
        get_flagged_ids(spark, model, enumerate([*EDGE_CASE_TEXTS, "a calm text"]))
        == []
    )
