"""Token counting with a cache keyed by text digest, so each text is encoded only once per tokenizer.

The cache is a directory with one append-only Parquet table of ``digest`` and ``n_tokens`` per tokenizer version.
A failed run adds nothing, and duplicate entries from concurrent runs are harmless.
"""

import hashlib
import json
import posixpath
import re
from collections.abc import Callable
from functools import cached_property
from importlib import metadata
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, sha2, unhex

from lendscope import storage
from lendscope.llm.frames import attach, arrow_row_udf, clean_text
from lendscope.llm.selection import find_new_contents
from lendscope.llm.vocabularies import read_vocabulary

# Maps each tokenizer file extension to the library that loads it.
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Size limits for the per-task cache of token counts by word.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_CHARS = 48

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def tokenizer_version(tokenizer_path: str | Path) -> str:
    """Return a digest of the tokenizer file and the name and version of the library that loads it."""
    library = _get_tokenizer_library(tokenizer_path)
    return hashlib.sha256(
        f"{library} {metadata.version(library)}\n".encode()
        + read_vocabulary(tokenizer_path)
    ).hexdigest()


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | Path,
    cache_dir: str,
    *,
    normalise: Callable[[Column], Column] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add each document's token count as ``n_tokens`` and append newly computed counts to the cache in ``cache_dir``.

    Encoding uses no BOS/EOS tokens, truncation or padding. Texts are normalised before hashing and encoding: null
    becomes an empty string (zero tokens) and invalid UTF-8 is repaired. ``normalise`` can add further steps, such as
    normalising line endings. Duplicate texts are encoded once, and empty input returns an empty DataFrame.
    """
    spark = documents.sparkSession
    cache_path = posixpath.join(
        cache_dir, f"tokenizer={tokenizer_version(tokenizer_path)}"
    )
    content = clean_text(normalise(clean_text(text))) if normalise else clean_text(text)
    digest = unhex(sha2(content, 256))
    contents = documents.select(digest.alias("digest"), content.alias("content"))
    digests = storage.materialize(contents.select("digest"))

    cached = (
        spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
        if storage.exists(spark, cache_path)
        else digests.limit(0)
    )
    counter = _TokenCounter(
        _get_tokenizer_library(tokenizer_path),
        spark.sparkContext.broadcast(read_vocabulary(tokenizer_path)),
    )
    cache_misses = find_new_contents(contents, digests, cached)
    cache_misses.select(
        "digest", arrow_row_udf(counter, "bigint")("content").alias("n_tokens")
    ).write.parquet(cache_path, "append")

    # A single aggregation both filters the cache to this corpus's digests and deduplicates its entries.
    cache_entries = (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(cache_path)
        .withColumn("wanted", lit(False))
    )
    by_digest = cache_entries.union(
        digests.selectExpr("digest", "NULL", "true")
    ).groupBy("digest")
    counts = by_digest.agg(
        F.max("n_tokens").alias("n_tokens"), bool_or("wanted").alias("wanted")
    ).filter("wanted")
    return attach(documents, storage.materialize(counts.drop("wanted")), digest=digest)


def _get_tokenizer_library(tokenizer_path: str | Path) -> str:
    if Path(tokenizer_path).suffix not in LIBRARIES:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(LIBRARIES)}: {tokenizer_path}"
        )
    return LIBRARIES[Path(tokenizer_path).suffix]


class _TokenCounter:
    def __init__(self, library: str, definition: Broadcast):
        self.library = library
        self.definition = definition

    def __call__(self, text: str) -> int:
        return self._count(text)

    @cached_property
    def _count(self) -> Callable[[str], int]:
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.definition.value)
            return lambda text: len(processor.encode(text))

        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(text: str) -> int:
            return len(tokenizer.encode(text, add_special_tokens=False))

        return (
            _WordTokenCountCache(count).total
            if _splits_on_word_boundaries(json.loads(self.definition.value))
            else count
        )


def _splits_on_word_boundaries(definition: dict) -> bool:
    """Return whether a space before a letter or digit always starts a new token, regardless of the preceding text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and all(
            re.fullmatch(r"[^\w\s]\S*", token["content"])
            and not (token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", ())
        )
    )


class _WordTokenCountCache(dict):
    """Memoises token counts per word. Summing them matches encoding the full text and is several times faster."""

    def __init__(self, count_fn: Callable[[str], int]):
        super().__init__()
        self.count = count_fn

    def total(self, text: str) -> int:
        first, *rest = re.split(r" (?=\w)", text)
        return self.count(first) + sum(map(self.__getitem__, rest))

    def __missing__(self, word: str) -> int:
        n_tokens = self.count(" " + word)
        if len(word) <= MAX_CACHED_WORD_CHARS and len(self) < MAX_CACHED_WORDS:
            self[word] = n_tokens
        return n_tokens
