"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lendscope import storage
from lendscope.llm import components, jaccard_join
from lendscope.llm.jaccard_join import JaccardJoin
from lendscope.llm.partenum import PartEnum, parity_sketch, sketch_distances
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, 1))
        if words
    )


def find_similar_pairs(sets: list[frozenset], threshold: str) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= Fraction(threshold) * len(a | b)
    ]


def label_connected_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def generate_varied_texts() -> list[str | None]:
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 60)
    long_text_words = generate_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "été",
        "ÉTÉ",
        *[base] * 20,
    ]
    texts += [apply_random_edits(base, seed, 1 + seed % 6) for seed in range(80)]
    texts += [
        f"{boilerplate} {generate_text(100 + seed, 1 + seed)}" for seed in range(40)
    ]
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 200, 5)
    ]
    texts += [generate_text(4, length) for length in (5, 8, 9, 11, 12, 20, 22, 44, 54)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "parts", "spoiled"),
    [(0.9, 3, 1), (0.8, 3, 1), (0.5, 4, 2), (0.95, 1, 0)],
)
def test_sets_at_threshold_share_required_number_of_signatures(
    threshold, parts, spoiled
):
    scheme = PartEnum(threshold, parts, spoiled)
    rng = np.random.default_rng(1)
    for union_size in [*range(2, 400), *rng.integers(400, 9000, 60).tolist()]:
        # A narrow hash range leaves most PartEnum partitions empty, which is the worst case.
        for hash_bound in (2**64, 2**61):
            hashes = rng.integers(1, hash_bound, union_size, np.uint64)
            hamming_distance = int(union_size * (1 - Fraction(str(threshold))))
            n_left_only = int(rng.choice([0, hamming_distance // 2, hamming_distance]))
            left = np.sort(hashes[hamming_distance - n_left_only :])
            right = np.sort(hashes[: union_size - n_left_only])
            (left_signatures, left_min_matches), (
                right_signatures,
                right_min_matches,
            ) = scheme.signatures(left), scheme.signatures(right)
            assert not hamming_distance or len(
                np.intersect1d(left_signatures, right_signatures)
            ) >= max(left_min_matches, right_min_matches)
            assert (
                sketch_distances([parity_sketch(left)], [parity_sketch(right)])
                <= hamming_distance
            )


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(3, "0.9", 512), (5, "0.8", 4)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, threshold, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", block)
    texts = generate_varied_texts()
    sets = [shingles(text, width) for text in texts]
    labels = label_connected_components(len(sets), find_similar_pairs(sets, threshold))
    expected = [
        (doc_id, len(sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]
    join = JaccardJoin(
        create_documents_df(spark, enumerate(texts)),
        width=width,
        threshold=float(threshold),
    )
    assert collect_sorted_rows(join.groups()) == expected


def test_classes_and_links_cover_all_similar_pairs(spark, as_if_large):
    texts = generate_varied_texts()
    sets = [shingles(text, 5) for text in texts]
    classes = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    links = [
        (a, b)
        for a, b in find_similar_pairs(sets, "0.8")
        if classes[a] == a and classes[b] == b
    ]
    join = JaccardJoin(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(join.classes()) == list(enumerate(classes))
    assert collect_sorted_rows(join.links()) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in links
    ]


def test_keeps_one_row_per_group_with_invalid_ids_and_conflicting_columns(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a + " more"),
        (7, text_b),
        (None, generate_text(3, 9)),
        (8, None),
        (9, None),
    ]
    deduplicated_df = JaccardJoin(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).deduplicated()
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, generate_text(3, 9)),
        (5, text_a),
        (7, text_b),
        (8, None),
        (9, None),
    ]
    assert_columns_unchanged(deduplicated_df)


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(JaccardJoin(create_documents_df(spark, [])).groups()) == []
    )


def test_contraction_finds_components_of_chain_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "FINAL_EDGES", 20)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, 1000 + n) for n in range(1, 90)]
        + [(-1, -2), (-2, -1)]
    )
    labels = dict(
        components.connected_components(
            storage.create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert all(labels[a] == labels[b] for a, b in edges)
    assert sorted(Counter(labels.values()).values()) == [2, 90, 151]
