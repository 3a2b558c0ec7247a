"""Queries that apply a corpus operator to a full table in a data directory, returning one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha1, sha2, size

from lendscope import storage
from lendscope.llm import (
    decontamination,
    language,
    mixing,
    quality,
    secret_scan,
    url_filters,
    warc,
)
from lendscope.llm.frames import attach, clean_text
from lendscope.llm.jaccard_join import JaccardJoin
from lendscope.llm.token_counts import count_tokens
from lendscope.llm.toxicity import train_toxicity
from lendscope.llm.vocabularies import vocabulary_path
from lendscope.sources.tables import read_table

SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.5

SITE_RULES = (
    ("site", "allow", "org/"),
    ("site", "block", "example.org/es/"),
    ("site", "block", "example.org/en/1"),
    ("site", "allow", "com/fr/"),
    ("site", "block", "com/de/"),
)

# Mix settings: round-robin source weights, output size as a multiple of the corpus, and maximum copies per document.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if it has too few files to use all cores."""
    return storage.repartition_if_small(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table, repartitioning if it has too few files to use all cores."""
    return storage.repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")


def is_held_out() -> Column:
    """Return true for the 20% of documents held out for model evaluation, and false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the ``labels`` table."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def plan_standard_mix(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents' ids, sources and sizes, and the mixing plan for :data:`SOURCE_WEIGHTS`."""
    sized_df = storage.materialize(
        documents.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    weights_df = mixing.with_cyclic_weights(
        mixing.source_sizes(sized_df), SOURCE_WEIGHTS
    )
    return sized_df, mixing.Mixer(MAX_COPIES).plan(
        sized_df, mixing.with_targets(weights_df, MIX_SHARE, MAX_COPIES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected, with cutoffs certified to reject at most 5% of good ones per language."""
    stats_df = quality.with_text_stats(
        read_documents(spark, data_dir).select("doc_id", "lang", "text")
    )
    stats_df = storage.materialize(stats_df.drop("text"))
    labels = (
        read_table(spark, data_dir, "labels", ["doc_id", "quality"]).dropna().distinct()
    )
    cutoffs = quality.certify_cutoffs(
        attach(stats_df, storage.materialize(labels), "inner", doc_id=col("doc_id"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.apply_cutoffs(stats_df, cutoffs).select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """List the secrets in each document, with counts by kind and a digest of the pattern-matched spans."""
    vocabulary = vocabulary_path(SECRET_VOCABULARY, tokenizer_dir)
    pattern_matches = secret_scan.filter_by_kind("secrets", *secret_scan.PATTERN_KINDS)

    def count_findings(kind: str) -> Column:
        return (
            size(secret_scan.filter_by_kind("secrets", kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return secret_scan.find_secrets(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        *map(count_findings, secret_scan.PATTERN_KINDS),
        sha2(secret_scan.format_spans(pattern_matches), 256).alias("base_sha256"),
        secret_scan.format_spans("secrets").alias("spans"),
        count_findings("random"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised classifier trained without the held-out labels."""
    documents = read_documents(spark, data_dir)
    model = train_toxicity(documents, training_labels(spark, data_dir))
    scores_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scores_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that are linked by a Jaccard similarity of 0.9 or more on three-word shingles."""
    return JaccardJoin(read_documents(spark, data_dir), width=3, threshold=0.9).groups()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using :data:`SITE_RULES` and the built-in patterns."""
    rules = url_filters.create_rule_table(
        spark, [*SITE_RULES, *url_filters.default_patterns()]
    )
    verdicts_df = url_filters.apply_url_rules(
        read_table(spark, data_dir, "pages", ["page_id", "url"]), rules
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def archived_pages(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC records, by default to a scratch directory, and read back each record's metadata."""
    with storage.scratch_folder(spark) as scratch_dir:
        warc.write_archive(
            warc.build_page_records(read_pages(spark, data_dir)),
            archive_dir or scratch_dir,
        )
    records = warc.read_archive(spark, archive_dir or scratch_dir).withColumn(
        "sha1", sha1("payload")
    )
    return records.select(
        warc.header_field(warc.PAGE_FIELD).cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        warc.base32(col("sha1")).alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        warc.header_field(warc.ORIGINAL_PAGE_FIELD).cast("bigint").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain items from the ``benchmark`` table and list the matching item ids."""
    documents = read_documents(spark, data_dir)
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_leaks(documents, leaks).select(
        "doc_id", "contaminated", "item_ids", "similarity"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix weighted by :data:`SOURCE_WEIGHTS`."""
    mixed_df = mixing.Mixer(MAX_COPIES).apply(
        *plan_standard_mix(read_documents(spark, data_dir))
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count each document's tokens. Without ``cache_dir``, use a fresh cache scoped to the Spark application."""
    tokenizer = vocabulary_path(TOKENIZER, tokenizer_dir)
    documents = read_documents(spark, data_dir).withColumn(
        "n_bytes", octet_length(clean_text("text")).cast("bigint")
    )
    with storage.scratch_folder(spark) as scratch_dir:
        counts_df = count_tokens(documents, tokenizer, cache_dir or scratch_dir)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language, using a text model trained on the documents and their ``lang`` labels."""
    model = language.train_text_model(read_documents(spark, data_dir))
    return language.identify_languages(read_pages(spark, data_dir), model)
