"""Tests that each corpus pipeline stage affects only the documents designed to trigger it."""

from collections import Counter

import pytest

import corpus_pipeline
from lendscope import storage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(900, 30)
# The toxic text and the password are synthetic test data.
BAD_DOCS_BY_STAGE = {
    "toxicity": [
        (n, f"{generate_text(n, 60)} stupid idiot scum") for n in range(200, 220)
    ],
    "near_duplicates": [
        (300, generate_text(1, 120)),
        (301, apply_random_edits(generate_text(2, 120), 1, 2)),
        (3, generate_text(3, 120)),
    ],
    "decontamination": [
        (400, f"{generate_text(400, 80)} {BENCHMARK_ITEM} {generate_text(401, 10)}")
    ],
    "secrets": [],
}
DOC_WITH_SECRET = (500, "log in with password=Zx81kQp0vvT3 today")
CLEAN_DOCS = [
    *((n, generate_text(n, 120), "en", f"source{n % 3}") for n in range(90)),
    (None, generate_text(99, 50), None, None),
]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n >= 200)) for n in (*range(40), *range(200, 210))]
    storage.create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    benchmark = storage.create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, folder):
    rows = [
        *CLEAN_DOCS,
        *enumerate(EDGE_CASE_TEXTS, 600),
        DOC_WITH_SECRET,
        *(row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    input_dtypes = documents.dtypes
    expected = Counter(row[:2] for row in rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = storage.materialize(stage(spark, documents, folder))
        expected -= Counter(BAD_DOCS_BY_STAGE[name])
        if name == "secrets":
            expected[500, "log in with password=[SECRET] today"] = expected.pop(
                DOC_WITH_SECRET
            )
        assert Counter(row[:2] for row in documents.collect()) == expected, name
        assert documents.dtypes == input_dtypes
    assert documents.filter("n_chars != length(text)").isEmpty()

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, documents, folder)
    assert max(Counter(row.doc_id for row in mixed_df.collect()).values()) == 2
    assert_columns_unchanged(mixed_df)


def test_handles_empty_input(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
