"""Build a training mix: toxicity filtering, deduplication, decontamination, secret redaction and source weighting.

Each stage takes a session, the output of the previous stage, and the directory containing the ``labels`` and
``benchmark`` tables. Stages preserve all input columns. Null and empty texts pass through unchanged, and empty
input produces empty output. Stage outputs are materialized under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from lendscope import storage
from lendscope.llm import decontamination, mixing, queries
from lendscope.llm.frames import unused_column_prefix
from lendscope.llm.jaccard_join import JaccardJoin
from lendscope.llm.secret_scan import redact_secrets
from lendscope.llm.toxicity import train_toxicity
from lendscope.llm.vocabularies import vocabulary_path
from lendscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the input documents and drop those classified as toxic."""
    docs = storage.repartition_if_small(docs, "doc_id")
    model = train_toxicity(docs, queries.training_labels(spark, sf_dir))
    score_col = unused_column_prefix(docs)
    return (
        docs.withColumn(score_col, model.score())
        .filter(col(score_col) < queries.TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by five-word shingle Jaccard similarity (threshold 0.8), keeping the smallest id per cluster."""
    return JaccardJoin(
        storage.repartition_if_small(docs, "doc_id"), width=5, threshold=0.8
    ).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks_df = decontamination.find_leaks(
        storage.repartition_if_small(docs, "doc_id"),
        read_table(spark, sf_dir, "benchmark"),
    )
    return decontamination.drop_leaks(docs, leaks_df)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents, and recompute ``n_chars`` where the text changed."""
    original_hash_col = unused_column_prefix(docs)
    hashed_df = storage.repartition_if_small(docs, "doc_id").withColumn(
        original_hash_col, xxhash64("text")
    )
    redacted_df = redact_secrets(hashed_df, vocabulary_path(queries.SECRET_VOCABULARY))
    n_chars = when(
        xxhash64("text") == col(original_hash_col), col("n_chars")
    ).otherwise(length("text"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, emitting zero to two copies of each, indexed by ``copy``."""
    docs, word_count_col = storage.repartition_if_small(
        docs, "doc_id"
    ), unused_column_prefix(docs)
    _, plan = queries.plan_standard_mix(docs)
    sized_df = docs.withColumn(word_count_col, mixing.word_count("text"))
    return (
        mixing.Mixer(queries.MAX_COPIES, size=word_count_col)
        .repeat(sized_df, plan)
        .drop(word_count_col)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, sf_dir))
    return docs
