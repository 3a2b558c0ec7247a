"""Tests for SimHash fingerprinting, radius search and benchmark leak detection against brute-force references."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from lendscope import storage
from lendscope.llm import decontamination, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

UINT64_MASK = 2**64 - 1


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def create_benchmark_df(spark, items):
    return storage.create_local_df(spark, items, "item_id bigint, text string")


def find_leaks_brute_force(rows, items) -> list[tuple]:
    def get_shingles(text: str) -> list[tuple]:
        return list(zip(*(text.split()[offset:] for offset in range(5))))

    item_freq = Counter(
        shingle for _, item in items for shingle in set(get_shingles(item))
    )
    leaks = []
    for item_id, item in items:
        weights = {
            shingle: math.log1p(len(items) / item_freq[shingle])
            for shingle in get_shingles(item)
        }
        window_size = len(item.split()) + 2 * (len(item.split()) // 10) - 4
        for doc_id, text in rows:
            doc_shingles = get_shingles(text)
            spans = {
                pos: weights.keys() & doc_shingles[pos : pos + window_size]
                for pos in range(len(doc_shingles))
                if doc_shingles[pos] in weights
            }
            similarities = {
                pos: round(sum(map(weights.get, span)) / sum(weights.values()), 9)
                for pos, span in spans.items()
            }
            if max(similarities.values(), default=0) >= 0.8:
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        pytest.approx(max(similarities.values())),
                        max(similarities, key=similarities.get),
                    )
                )
    return sorted(leaks)


def test_fingerprint_is_bitwise_majority_of_features(spark):
    words = generate_text(1, 70).replace("ba", "").replace("lo", " the ").split()[:70]
    words_df = storage.create_local_df(spark, [(words,)], "words array<string>")
    hashes = dict(
        zip(
            words,
            words_df.selectExpr(
                "transform(words, word -> shiftleft(xxhash64(word), 1))"
            ).first()[0],
        )
    )
    hashes = {word: value | (len(word) <= 3) for word, value in hashes.items()}

    def compute_fingerprint(window: list[str]) -> int:
        tail_features = [
            hashes[word] ^ (hashes[prev_word] >> 1) * (len(word) <= 3)
            for prev_word, word in pairwise(window)
        ]
        features = [hashes[window[0]], *tail_features]
        return to_signed_int64(
            sum(
                (2 * sum(feature >> bit & 1 for feature in features) > len(window))
                << bit
                for bit in range(64)
            )
        )

    expected = [
        (start, width, compute_fingerprint(words[start : start + width]))
        for start in range(0, 70, 3)
        for width in decontamination.WINDOW_WIDTHS
        if start + width <= 70
    ]
    assert (
        collect_sorted_rows(
            simhash.window_fingerprints(words_df, [], decontamination.WINDOW_WIDTHS, 3)
        )
        == expected
    )


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_hamming_radius_join_matches_brute_force(spark, radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(30)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
        for value in indexed
        for n_flips in range(12)
    ]
    dfs = [
        storage.create_local_df(
            spark,
            [(7, to_signed_int64(value)) for value in values],
            "width int, fingerprint bigint",
        )
        for values in (probes, indexed)
    ]
    expected = {
        (to_signed_int64(a), to_signed_int64(b))
        for a in probes
        for b in indexed
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    }
    assert (
        set(
            collect_sorted_rows(
                simhash.join_within_radius(*dfs, radius), "fingerprint", "near"
            )
        )
        == expected
    )


def test_finds_quoted_items_at_every_offset_across_multiple_passes(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "INDEX_ENTRIES_PER_PASS", 20_000)
    items = [
        (length, generate_text(length, length)) for length in (14, 19, 29, 44, 59, 154)
    ]
    rows, expected = [], []
    for length, item in items:
        min_words = math.ceil(0.8 * (length - 4)) + 4
        for offset in range(5):
            for n_quoted in (length, min_words, min_words - 1):
                if n_quoted >= min_words:
                    expected.append(
                        (
                            len(rows),
                            length,
                            pytest.approx((n_quoted - 4) / (length - 4)),
                            offset,
                        )
                    )
                quotation = ",\n".join(item.upper().split()[:n_quoted])
                rows.append((len(rows), "lead " * offset + quotation + " end" * offset))
    leaks = decontamination.find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert (
        collect_sorted_rows(leaks, "doc_id", "item_id", "similarity", "first_word")
        == expected
    )


def test_tolerates_edits_and_ignores_shared_template(spark):
    template = generate_text(1, 50)
    words = generate_text(2, 60).split()
    items = [
        *((n, f"{template} {generate_text(10 + n, 8)}") for n in range(20)),
        (99, " ".join(words)),
    ]
    edited_texts = [
        " ".join(
            [generate_text(pos, pos), *words[:pos], "changed", *words[pos + pos % 2 :]]
        )
        for pos in range(5, 55)
    ]
    documents = create_documents_df(
        spark,
        [
            *enumerate(edited_texts),
            (100, f"{template} {generate_text(3, 30)}"),
            (101, items[4][1]),
        ],
    )
    leaks = decontamination.find_leaks(documents, create_benchmark_df(spark, items))
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        *((n, 99) for n in range(50)),
        (101, 4),
    ]


def test_edited_item_leaks_match_brute_force_at_every_offset(spark):
    items = [(length, generate_text(length, length)) for length in range(20, 61)]
    items += [
        *(
            (n, f"{generate_text(1, 30)} {generate_text(n, 12)}")
            for n in range(100, 108)
        ),
        (200, f"{generate_text(2, 9)} " * 4),
    ]
    quotations = [
        apply_random_edits(item, 10 * item_id + variant, 1 + variant % 3)
        for item_id, item in items
        for variant in range(9)
    ]
    for item_id, item in items:
        words = item.split()
        middle = len(words) // 2
        for n_removed, n_added in (
            (1, 1),
            (2, 2),
            (3, 0),
            (0, len(words) // 10),
            (0, len(words) // 5),
        ):
            quotations.append(
                " ".join(
                    [
                        *words[:middle],
                        generate_text(1000 + item_id, n_added),
                        *words[middle + n_removed :],
                    ]
                )
            )
    rows = list(
        enumerate(
            "lead " * offset + quotation + " end" * 9
            for quotation in quotations
            for offset in range(4)
        )
    )
    leaks = decontamination.find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    actual = collect_sorted_rows(leaks, "doc_id", "item_id", "similarity", "first_word")
    expected = find_leaks_brute_force(rows, items)
    assert len(actual) == len(expected) > 500
    assert actual == expected


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(1, 20)
    items = [
        (1, item),
        (1, item),
        (2, item.upper()),
        (None, "only three words"),
        (3, None),
        (4, "?!"),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS, 10), (1, item), (1, item), (1, "clean")]
    rows.append((None, f"{generate_text(2, 30_000)} Only three words."))
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    leaks = decontamination.find_leaks(
        documents, with_conflicting_columns(create_benchmark_df(spark, items))
    )
    flagged = collect_sorted_rows(
        decontamination.flag_leaks(documents, leaks),
        "doc_id",
        "contaminated",
        "item_ids",
        "similarity",
    )
    assert flagged[:4] == [
        (None, True, [], 1),
        (1, False, [], 0),
        (1, True, [1, 2], 1),
        (1, True, [1, 2], 1),
    ]
    clean_df = decontamination.drop_leaks(documents, leaks)
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "clean"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    assert_columns_unchanged(clean_df)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "some item")]), ([(1, "some text")], [])]
)
def test_handles_empty_input(spark, rows, items):
    assert decontamination.find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).isEmpty()
