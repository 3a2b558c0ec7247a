"""Identify the language of web pages by Bayesian fusion of their text, markup and URL.

    P(language | page) ~ P(text | language) * P(declared language | language) * P(language | host)

The first factor is a naive Bayes model of byte trigrams, trained on labelled documents. The other two are estimated
from that model's predictions on the input pages, so unreliable declarations such as template defaults are
down-weighted. Priors are smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards
the corpus and the language of its country code. Each page is excluded from its own estimates (leave-one-out).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    create_map,
    expr,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    try_element_at,
    when,
    zip_with,
)

from lendscope import storage
from lendscope.llm.frames import attach, to_utf8_bytes, arrow_row_udf, clean_text
from lendscope.llm.url_filters import extract_host

# Primary language of selected country-code suffixes.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}
# Prior confidence in a country-code suffix and in a declared language.
SUFFIX_TRUST, DECLARATION_TRUST = 0.8, 0.9

# Together these limit the text model to 64 MB.
MAX_LANGUAGES = 256
TRIGRAM_BITS = 16
# Log-likelihood divisor: every byte appears in three trigrams, so they are far from independent.
OVERLAP = 3

# Matches markup and boilerplate. An unclosed element extends to the end of the page.
NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
DECLARED_LANGUAGE_PATTERN = (
    r"(?i)<(?:html\b[^<>]*?\blang|meta\b[^<>]*?content-language[^<>]*?\bcontent)"
    r"""\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)

# A ``bytes.translate`` table that replaces every ASCII character except lowercase letters with a space.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code) in string.ascii_lowercase else 32
    for code in range(256)
)


@dataclass(frozen=True)
class TextModel:
    """Trigram model: ``languages`` in code-point order and a (hashed trigram, language) log-probability matrix."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_text_model(
    documents: DataFrame, *, text: str = "text", language: str = "lang"
) -> TextModel:
    """Train a text model from per-language trigram counts. Rows with a null language are skipped."""
    labelled = documents.filter(col(language).isNotNull()).select(
        language, to_utf8_bytes(lower(text))
    )
    language_rows = storage.collect_bounded(
        labelled.select(language).distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row[0] for row in language_rows)
    language_index = {lang: i for i, lang in enumerate(languages)}
    shape = (len(languages), 1 << TRIGRAM_BITS)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(shape, np.int64)
        for batch in batches:
            for lang, content in zip(*batch.columns):
                np.add.at(
                    partial_counts[language_index[lang.as_py()]],
                    _trigram_hashes(content.as_py()),
                    1,
                )
        cells = np.flatnonzero(partial_counts)
        yield pa.record_batch({"cell": cells, "n": partial_counts.flat[cells]})

    totals = (
        labelled.mapInArrow(count_trigrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full(shape, 0.1)
    counts.flat[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    return TextModel(
        languages, np.log(counts.T / counts.sum(axis=1)).astype(np.float32, order="C")
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    *,
    smoothing: float = 5.0,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each row's id, ``host``, ``declared`` language, ``text_lang``, fused ``lang`` and its ``confidence``.

    ``smoothing`` is the weight of each level's parent prior, in pages. For a page without letters, ``text_lang`` is
    null and the other evidence is used, falling back to the most common language in the corpus. Ties go to the first
    language, duplicate rows are each counted, and a model without languages yields nulls. Other columns are ignored.
    """
    evidence = _extract_page_evidence(
        pages.select(key, url, html).toDF("id", "url", "html"), model
    )
    languages = array(*map(lit, model.languages)).cast("array<string>")
    belief_sums = array(
        *(F.sum(col("belief")[i]) for i in range(len(model.languages)))
    ).cast("array<double>")

    def with_leave_one_out_sums(df: DataFrame, level: str) -> DataFrame:
        """Add ``others``: the summed beliefs of all other pages with the same value in the ``level`` column."""
        sums = storage.materialize(
            evidence.filter(col(level) != "")
            .groupBy(level)
            .agg(belief_sums.alias("others"))
        )
        others = expr(
            "zip_with(coalesce(others, belief), belief, (total, own) -> greatest(total - own, 0D))"
        )
        return attach(df, sums, **{level: col(level)}).withColumn("others", others)

    def global_leave_one_out_sums(df: DataFrame) -> Column:
        totals = array(
            *(lit(total or 0.0) for total in df.agg(belief_sums).first()[0])
        ).cast("array<double>")
        return zip_with(
            totals, "belief", lambda total, belief: greatest(total - belief, lit(0.0))
        )

    suffix_lang = try_element_at(
        create_map(*map(lit, sum(SUFFIX_LANGUAGES.items(), ()))), col("suffix")
    )
    corpus_prior = _normalise(
        transform(global_leave_one_out_sums(evidence), lambda total: total + 1)
    )
    suffix_odds = SUFFIX_TRUST / (1 - SUFFIX_TRUST)
    base_prior = zip_with(
        corpus_prior,
        languages,
        lambda p, lang: p + when(lang == suffix_lang, suffix_odds).otherwise(0),
    )
    fused = evidence.withColumn("prior", _normalise(base_prior))
    for level in ("suffix", "domain", "host"):
        smoothed = zip_with(
            "others", "prior", lambda count, parent: count + smoothing * parent
        )
        fused = storage.materialize(
            with_leave_one_out_sums(fused, level)
            .withColumn("prior", _normalise(smoothed))
            .drop("others")
        )

    error_prob = (1 - DECLARATION_TRUST) / max(len(model.languages), 1)
    markup_prior = transform(
        languages,
        lambda lang: when(lang == col("declared"), DECLARATION_TRUST).otherwise(
            error_prob
        ),
    )
    markup_counts = zip_with(
        "others", markup_prior, lambda count, p: count + smoothing * p
    )
    markup_totals = global_leave_one_out_sums(evidence.filter("declared != ''"))
    markup_likelihood = zip_with(
        markup_counts, markup_totals, lambda count, total: count / (total + smoothing)
    )
    context = when(col("declared") == "", col("prior")).otherwise(
        zip_with("prior", markup_likelihood, lambda a, b: a * b)
    )
    joint = zip_with(
        "likelihood", context, lambda likelihood, weight: likelihood * weight
    )
    return (
        with_leave_one_out_sums(fused, "declared")
        .withColumn("posterior", _normalise(joint))
        .select(
            col("id").alias(key),
            "host",
            nullif("declared", lit("")).alias("declared"),
            when(
                array_max("belief") > 0, _most_likely_language("belief", languages)
            ).alias("text_lang"),
            _most_likely_language("posterior", languages).alias("lang"),
            F.round(array_max("posterior"), 9).alias("confidence"),
        )
    )


def _extract_page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Materialize the language signals from each page's own URL, markup and text.

    ``likelihood`` is scaled to a maximum of 1. ``belief`` sums to 1, or is all zeros for a page without letters.
    """
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_text(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        trigrams, counts = np.unique(_trigram_hashes(text), return_counts=True)
        log_likelihood = counts @ broadcast_log_probs.value[trigrams] / OVERLAP
        likelihood = np.exp(log_likelihood - log_likelihood.max(initial=-np.inf))
        return likelihood, likelihood / likelihood.sum() * bool(len(trigrams))

    content = lower(regexp_replace(clean_text("html"), NON_CONTENT_PATTERN, " "))
    parsed = pages.select(
        "id",
        regexp_replace(extract_host("url"), r"\A[^@]*@|\.?(:\d*)?\z", "").alias("host"),
        lower(regexp_extract(clean_text("html"), DECLARED_LANGUAGE_PATTERN, 1)).alias(
            "declared"
        ),
        to_utf8_bytes(content).alias("prose"),
    )
    scored = parsed.withColumn(
        "text",
        arrow_row_udf(score_text, "likelihood array<double>, belief array<double>")(
            "prose"
        ),
    )
    domain = regexp_extract(
        "host",
        r"(?<![^.])[^.]++\.((ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*+)\z",
        0,
    )
    suffix = regexp_extract("host", r"\.([a-z][^.]*+)\z", 1)
    return storage.materialize(
        scored.select(
            "id",
            "host",
            domain.alias("domain"),
            suffix.alias("suffix"),
            "declared",
            "text.*",
        )
    )


def _trigram_hashes(text: bytes) -> np.ndarray:
    """Hash the byte trigrams whose middle byte is a letter."""
    codes = np.frombuffer(b" " + text.translate(_LETTERS_ONLY) + b" ", np.uint8).astype(
        np.uint32
    )
    packed = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[codes[1:-1] != 32]
    return packed * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS)


def _normalise(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(weights, lambda weight: weight / total)

    return aggregate(
        weights, lit(0.0), lambda total, weight: total + weight, divide_by_total
    )


def _most_likely_language(weights: str, languages: Column) -> Column:
    return get(languages, (array_position(weights, array_max(weights)) - 1).cast("int"))
