"""Group near-duplicates with MinHash LSH (Broder, 1997), so that statistics count a duplicated text only once.

Texts that share a band are linked without pairwise verification, so the cost is linear and no text is shuffled. The
result is too approximate for dropping documents; use ``jaccard_join`` for exact matching.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from lendscope import storage
from lendscope.llm.components import connected_components
from lendscope.llm.frames import attach, to_utf8_bytes, arrow_row_udf
from lendscope.llm.shingles import hashed_shingle_set

SHINGLE_WORDS = 3
# Two texts share a band with probability 99.9% at a Jaccard similarity of 0.7, and 0.2% at 0.1.
BANDS, HASHES_PER_BAND = 24, 4
SHINGLE_BATCH_SIZE = 1024

_MULTIPLIERS = np.random.PCG64(0).random_raw((BANDS * HASHES_PER_BAND, 1)) | np.uint64(
    1
)


def find_near_duplicate_groups(texts: DataFrame) -> DataFrame:
    """Return the materialized ``text_hash`` and ``copy_group`` of each ``text`` that has a near-duplicate."""
    bands = arrow_row_udf(_minhash_bands, "array<bigint>")(to_utf8_bytes("text"))
    signatures = storage.materialize(
        texts.select(col("text_hash").alias("a"), bands.alias("bands"))
    )
    bucket_members = signatures.select("a", explode("bands").alias("band"))
    bucket_bounds = bucket_members.groupBy("band").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    shared_buckets = storage.materialize(bucket_bounds.filter("b != last").drop("last"))
    edges = (
        attach(bucket_members, shared_buckets, "inner", band=col("band"))
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )
    return connected_components(storage.materialize(edges)).toDF(
        "text_hash", "copy_group"
    )


def _minhash_bands(text: bytes) -> list[int]:
    hashes = hashed_shingle_set(text.lower().split(), SHINGLE_WORDS)
    if not len(hashes):
        return []
    batches = (
        hashes[start : start + SHINGLE_BATCH_SIZE]
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE)
    )
    minhashes = np.min(
        [(_MULTIPLIERS * batch).min(axis=1) for batch in batches], axis=0
    )
    return minhashes.reshape(BANDS, HASHES_PER_BAND).sum(axis=1).view(np.int64).tolist()
