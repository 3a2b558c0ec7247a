"""Check the corpus queries on the shared datasets against reference implementations, labels and ground truth."""

import hashlib
import re
import zlib

import pandas as pd
import pytest

from lendscope.llm import queries, url_filters
from tests.llm.corpus import split_words
from tests.llm.test_jaccard_join import (
    find_similar_pairs,
    shingles,
    label_connected_components,
)
from tests.llm.test_quality import BASE_METRIC_COLUMNS, compute_expected_counts
from tests.llm.test_token_counts import count_reference_tokens
from tests.llm.test_url_filters import apply_rules_brute_force
from tests.llm.test_warc import build_expected_records
from tests.support import get_dataset_dir, pairwise_auc, collect_sorted_rows


def table(name: str, scale: str = "sf0.01") -> pd.DataFrame:
    pdf = pd.read_parquet(f"{get_dataset_dir(scale)}/{name}.parquet")
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def test_quality_verdicts_match_reference_and_labels(spark):
    documents = table("documents")
    verdicts = queries.quality_verdicts(spark, get_dataset_dir("sf0.01"))
    expected = [
        (row.doc_id, *compute_expected_counts(row.text))
        for row in documents.itertuples()
    ]
    assert collect_sorted_rows(verdicts, "doc_id", *BASE_METRIC_COLUMNS) == expected
    labelled = (
        queries.quality_verdicts(spark, get_dataset_dir("sf0.1"))
        .toPandas()
        .merge(table("labels", "sf0.1"))
    )
    assert not (labelled.kept & labelled.base_failed).any()
    keep_rate = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert keep_rate[1] >= 0.95 and keep_rate[0] <= 0.1


def test_toxicity_on_held_out_labels(spark):
    scored = queries.toxicity_scores(spark, get_dataset_dir("sf0.1")).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(table("labels", "sf0.1"))
    flag_rate = held_out.groupby("toxic").predicted.mean()
    assert (
        flag_rate[1] >= 0.9
        and flag_rate[0] <= 0.01
        and pairwise_auc(held_out.score, held_out.toxic) >= 0.95
    )


def test_toxicity_scores_ignore_held_out_labels_and_metadata_columns(spark, tmp_path):
    labels = table("labels", "sf0.001")
    labels.loc[
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id], "toxic"
    ] = 1
    labels.to_parquet(tmp_path / "labels.parquet")
    table("documents", "sf0.001").assign(lang="xx", source="other")[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    actual, expected = (
        collect_sorted_rows(queries.toxicity_scores(spark, data_dir))
        for data_dir in (str(tmp_path), get_dataset_dir("sf0.001"))
    )
    assert actual == expected


def test_jaccard_groups_match_reference(spark):
    documents = table("documents", "sf0.001")
    shingle_sets = [shingles(text, 3) for text in documents.text]
    similar_pairs = find_similar_pairs(shingle_sets, "0.9")
    components = documents.doc_id[
        label_connected_components(len(shingle_sets), similar_pairs)
    ]
    expected = zip(documents.doc_id, map(len, shingle_sets), components, strict=True)
    actual = queries.jaccard_groups(spark, get_dataset_dir("sf0.001"))
    assert similar_pairs and collect_sorted_rows(
        actual, "doc_id", "n_shingles", "component_id"
    ) == list(expected)


def test_url_verdicts_match_brute_force(spark):
    rules = [*queries.SITE_RULES, *url_filters.default_patterns()]
    expected = [
        (row.page_id, *apply_rules_brute_force(row.url, rules))
        for row in table("pages").itertuples()
    ]
    assert (
        collect_sorted_rows(queries.url_verdicts(spark, get_dataset_dir("sf0.01")))
        == expected
    )


def test_archived_pages_match_reference(spark):
    expected = build_expected_records(list(table("pages").itertuples(index=False)))
    assert (
        collect_sorted_rows(queries.archived_pages(spark, get_dataset_dir("sf0.01")))
        == expected
    )


def test_benchmark_leaks_match_substring_search(spark):
    def normalise(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = {
        row.item_id: normalise(row.text) for row in table("benchmark").itertuples()
    }
    texts = {row.doc_id: normalise(row.text) for row in table("documents").itertuples()}
    expected = [
        (doc_id, [item_id for item_id in items if items[item_id] in text])
        for doc_id, text in texts.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, get_dataset_dir("sf0.01")),
            "doc_id",
            "item_ids",
        )
        == expected
    )


def test_source_mix_meets_target_sizes(spark):
    mixed = (
        queries.source_mix(spark, get_dataset_dir("sf0.01"))
        .orderBy("doc_id")
        .toPandas()
    )
    assert mixed["size"].tolist() == [
        len(split_words(text)) for text in table("documents").text
    ]
    sources = mixed.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert (sources.source_size == sources["size"]).all() and (
        mixed.taken <= 2 * mixed["size"]
    ).all()
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.05)


def test_document_tokens_match_reference(spark):
    documents = table("documents")
    counts = zip(
        documents.itertuples(),
        count_reference_tokens(queries.TOKENIZER, documents.text),
        strict=True,
    )
    expected = [
        (row.doc_id, len(row.text.encode()), count, count > 512)
        for row, count in counts
    ]
    assert (
        collect_sorted_rows(queries.document_tokens(spark, get_dataset_dir("sf0.01")))
        == expected
    )


def test_page_languages_match_held_out_url_path_prefix(spark):
    detected = (
        queries.page_languages(spark, get_dataset_dir("sf0.01"))
        .toPandas()
        .merge(table("pages"))
    )
    assert (detected.lang == detected.url.str.split("/").str[3]).mean() >= 0.98
