"""Check cached token counts against encoding each text directly with the tokenizer library."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendscope.llm.queries import TOKENIZER
from lendscope.llm.token_counts import count_tokens
from lendscope.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def count_reference_tokens(tokenizer_name: str, texts) -> list[int]:
    path = str(vocabulary_path(tokenizer_name))
    if tokenizer_name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=path).encode(
                    [text or "" for text in texts]
                ),
            )
        )
    tokenizer = Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]


def test_counts_match_reference_when_tokenizers_share_cache_dir(spark, tmp_path):
    fragments = [
        *"  \n\t\u00a0\u180e\x1c'é_!",
        "  ",
        "the",
        "'s",
        "42",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    for tokenizer_name in (TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"):
        token_counts = count_tokens(
            documents, vocabulary_path(tokenizer_name), str(tmp_path)
        )
        assert collect_sorted_rows(token_counts, "doc_id", "n_tokens") == list(
            enumerate(count_reference_tokens(tokenizer_name, texts))
        )
    assert_columns_unchanged(token_counts)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path, any_size):
    def get_counts_and_cache_size(texts, **options):
        documents = create_documents_df(spark, enumerate(texts))
        token_counts = count_tokens(
            documents, vocabulary_path(TOKENIZER), str(tmp_path), **options
        )
        return [
            count
            for _, count in collect_sorted_rows(token_counts, "doc_id", "n_tokens")
        ], pq.read_table(tmp_path).num_rows

    assert get_counts_and_cache_size([]) == ([], 0)
    assert get_counts_and_cache_size(["a b", "a b", "c", None, ""]) == (
        [2, 2, 1, 0, 0],
        3,
    )
    assert get_counts_and_cache_size(["a b", "c", "c", "d e f"]) == ([2, 1, 1, 3], 4)
    assert get_counts_and_cache_size(["  a b "], normalise=trim) == ([2], 4)
