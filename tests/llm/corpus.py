"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit

from lendscope import storage

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One  two",
    "ÉTÉ été\u00a0x \u2028 😀 \0 \x1c\x85",
]
EDGE_CASE_TEXTS += ["x" * 50_000, "a b " * 30_000]

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "node",
        "size",
        "words",
        "count",
        "digest",
        "text_hash",
        "kind",
        "level",
        "token",
        "address",
    ),
    *(
        "score",
        "rate",
        "payload",
        "first",
        "item",
        "votes",
        "_spare",
        "_spare__id",
        "_right_0",
        "odd.name",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts with different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ba", "de", "ki", "lo", "mu", "na", "ri", "so"], k=3))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{seed}x{i}"], [], [words[pos], f"more{seed}x{i}"]]
        )
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return storage.create_local_df(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def assert_columns_unchanged(df, but=()) -> None:
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in but]
    assert {row[name] for row in df.collect() for name in names} == {"mine"}
