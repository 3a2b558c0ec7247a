"""Tests for signal precedence in page language identification. Sentences and URLs are synthetic."""

import pytest

from lendscope import storage
from lendscope.llm import language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SAMPLES = {
    "de": "Der kleine Hund läuft schnell über die Straße und sucht seinen Knochen zwischen den Bäumen.",
    "en": "The little dog runs quickly across the street and looks for his bone between the trees.",
    "fr": "Le petit chien traverse vite la rue et cherche son os entre les arbres de la forêt.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((1, text, lang) for lang, text in SAMPLES.items()),
        (2, None, "en"),
        (3, "no label", None),
    ] * 500
    return language.train_text_model(
        with_conflicting_columns(create_documents_df(spark, rows))
    )


def run_language_identification(spark, model, rows):
    return language.identify_languages(
        with_conflicting_columns(storage.create_local_df(spark, rows, PAGES_SCHEMA)),
        model,
    )


def test_prefers_unambiguous_text_and_falls_back_to_other_signals(
    spark, model, any_size
):
    hosts = {"de": "news.kurier.com", "en": "www.herald.com", "fr": "journal.co.uk"}
    page_counts = {"de": 10, "en": 30, "fr": 10}
    known_pages = [
        (0, f"http://{hosts[lang]}/", f"<html lang={lang}>{text}")
        for lang, text in SAMPLES.items()
    ]
    hidden_html = (
        f"<script>'</p>{SAMPLES['en'] * 9}'</script><!-- {SAMPLES['en'] * 9} -->"
    )
    cases = [
        (
            "http://www.herald.com/",
            f'<html lang="en">{hidden_html}<p>{SAMPLES["de"]}',
            "de",
        ),
        ("http://user@NEWS.kurier.com:8080/", "<p>2024</p>", "de"),
        ("http://new.journal.co.uk/", None, "fr"),
        ("http://unseen.at/", "", "de"),
        ("http://unseen.org/", "<HTML class=a LANG='fr-CA'>", "fr"),
        (None, '<meta http-equiv="Content-Language" content="de">', "de"),
        (None, None, "en"),
    ]
    rows = [
        page
        for page, lang in zip(known_pages, SAMPLES, strict=True)
        for _ in range(page_counts[lang])
    ]
    result_df = run_language_identification(
        spark,
        model,
        rows + [(n, url, html) for n, (url, html, _) in enumerate(cases, 1)],
    )
    assert collect_sorted_rows(result_df.filter("page_id > 0"), "page_id", "lang") == [
        (n, case[2]) for n, case in enumerate(cases, 1)
    ]


def test_prior_uses_hierarchical_smoothing(spark, model):
    result_df = run_language_identification(
        spark,
        model,
        [
            *[(1, "http://a.site.com/", SAMPLES["fr"])] * 5,
            (2, "http://b.site.com/", ""),
        ],
    )
    corpus_prior = (5 + 1) / (5 + 3)
    suffix_prior = (5 + 5 * corpus_prior) / 10
    domain_prior = (5 + 5 * suffix_prior) / 10
    blank_page_df = result_df.filter("page_id = 2")
    assert collect_sorted_rows(blank_page_df, "text_lang", "lang", "confidence") == [
        (None, "fr", pytest.approx(domain_prior))
    ]


def test_handles_edge_case_pages_ties_and_empty_input(spark, model):
    pages = [
        (None, text, text)
        for text in [*EDGE_CASE_TEXTS, "<script" * 5000, "<" * 50_000]
    ]
    classified_df = run_language_identification(spark, model, pages).filter(
        "confidence BETWEEN 0.33 AND 1 AND lang IS NOT NULL"
    )
    assert classified_df.count() == len(pages)
    assert collect_sorted_rows(
        run_language_identification(spark, model, [(1, None, None)]),
        "lang",
        "confidence",
    ) == [("de", pytest.approx(1 / 3))]
    assert run_language_identification(spark, model, []).isEmpty()
    untrained_model = language.train_text_model(create_documents_df(spark, []))
    assert collect_sorted_rows(
        run_language_identification(
            spark, untrained_model, [(1, "http://a.de/", "Text")]
        ),
        "lang",
        "confidence",
    ) == [(None, None)]
