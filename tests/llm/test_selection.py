"""Bloom filter selection returns the same rows as a plain join and shuffles few unmatched rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from lendscope import storage
from lendscope.llm import selection
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_documents_df,
    with_conflicting_columns,
)


def create_materialized_df(spark, ids):
    return storage.materialize(
        storage.create_local_df(
            spark, [(n, str(n)) for n in ids], "id bigint, note string"
        )
    )


@pytest.mark.parametrize(
    "max_blocks", [selection.MAX_BLOCKS, 5, 1], ids=["roomy", "crowded", "too_small"]
)
def test_results_are_independent_of_bloom_filter_size(
    spark, as_if_large, monkeypatch, max_blocks
):
    monkeypatch.setattr(selection, "MAX_BLOCKS", max_blocks)
    rows = [
        *((n, "text") for n in range(500)),
        *[(7, "copy")] * 250,
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
    ]
    lookup_ids = {None, 10**6, *range(0, 700, 7)}
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    lookup = create_materialized_df(spark, lookup_ids)
    matched_rows = selection.filter_matched(
        documents, lookup, id=col("doc_id")
    ).collect()
    unmatched = selection.filter_unmatched(documents, lookup, id=col("doc_id"))
    assert Counter(row[:2] for row in matched_rows) == Counter(
        row for row in rows if row[0] in lookup_ids
    )
    assert Counter(row[:2] for row in unmatched.collect()) == Counter(
        row for row in rows if row[0] not in lookup_ids
    )
    assert (
        all(row.note == str(row.doc_id) for row in matched_rows)
        and unmatched.dtypes == documents.dtypes
    )
    assert_columns_unchanged(unmatched)
    joined = selection.left_join_lookup(
        documents.withColumn("note", lit("stale")), lookup, id=col("doc_id")
    )
    expected = Counter(
        (*row, str(row[0]) if row[0] in lookup_ids else None) for row in rows
    )
    assert Counter((*row[:2], row.note) for row in joined.collect()) == expected


def test_bloom_filter_prunes_most_unmatched_rows_before_join(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(selection, "attach", lambda df, *_, **__: df)
    candidates = selection.filter_matched(
        spark.range(100_000),
        create_materialized_df(spark, range(0, 100_000, 50)),
        id=col("id"),
    )
    assert 2_000 <= candidates.count() < 3_000


def test_empty_tables(spark, any_size):
    assert (
        selection.filter_unmatched(
            spark.range(9), create_materialized_df(spark, []), id=col("id")
        ).count()
        == 9
    )
    assert selection.filter_matched(
        spark.range(0), create_materialized_df(spark, [1]), id=col("id")
    ).isEmpty()


def test_rejects_mismatched_join_key_types_because_hashes_differ(spark, as_if_large):
    with pytest.raises(TypeError, match="same types"):
        selection.filter_matched(
            spark.range(9), create_materialized_df(spark, [1]), id=col("id").cast("int")
        )
