"""SimHash fingerprints of word windows (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012).

Each fingerprint bit is the majority vote of that bit across the window's features, one per word. A short word's
feature includes the preceding word; otherwise a few repeats of "the" would dominate the vote and make unrelated
windows look similar. Bitwise full adders count all 64 bit positions at once, so a fingerprint costs a few operations
per word, most of which are shared by windows with the same start. Only built-in Spark expressions are used.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    posexplode_outer,
    size,
)

from lendscope import storage
from lendscope.functions.codegen import split_codegen_methods
from lendscope.functions.sql import array_of
from lendscope.llm.frames import broadcast_if_small

SHORT_WORD_BYTES = 3
BLOCKS, BLOCK_BITS = 4, 16
INDEX_BROADCAST_BYTES = 128 << 20


def window_fingerprints(
    texts: DataFrame,
    passthrough_cols: Sequence[str],
    widths: Sequence[int],
    stride: int,
) -> DataFrame:
    """Compute SimHash fingerprints for sliding windows over the ``words`` array.

    Returns ``passthrough_cols`` plus ``start``, ``width`` and ``fingerprint``. Widths must be odd. A window of each
    width starts every ``stride`` words from index 0, provided it fits within the array.
    """
    max_width = max(widths)
    # The least significant bit of each hash flags a short word.
    word_hash_sql = (
        f"shiftleft(xxhash64(word), 1) | int(octet_length(word) <= {SHORT_WORD_BYTES})"
    )
    hashed = texts.select(
        *passthrough_cols, expr(f"transform(words, word -> {word_hash_sql}) AS hashes")
    )
    starts = hashed.withColumn(
        "start", expr(f"explode(sequence(0, greatest(size(hashes) - 1, 0), {stride}))")
    )
    spans = starts.select(
        *passthrough_cols,
        "start",
        expr(f"slice(hashes, start + 1, {max_width}) AS span"),
    )
    word_cols = [
        expr(f"coalesce(get(span, {i}), 0L) AS word_{i}") for i in range(max_width)
    ]
    df = spans.select(
        *passthrough_cols,
        "start",
        split_codegen_methods(size("span")).alias("room"),
        *word_cols,
    )
    feature_cols = ["word_0", *(f"feature_{i}" for i in range(1, max_width))]
    df = df.selectExpr(
        "*",
        *(f"{_feature_hash_sql(i)} AS {feature_cols[i]}" for i in range(1, max_width)),
    )

    adders = _FullAdderBuilder()
    majority_exprs = [
        f"if(room >= {width}, {adders.majority(feature_cols[:width])}, NULL)"
        for width in widths
    ]
    for depth in sorted(adders.layers):
        df = df.selectExpr("*", *adders.layers[depth])
    fingerprints = array_of(majority_exprs, "bigint").alias("fingerprints")
    packed = df.select(
        *passthrough_cols,
        split_codegen_methods(col("start")).alias("start"),
        fingerprints,
    )
    # With an inner explode, Spark would infer a filter on the array size and inline the whole adder network into it.
    exploded = packed.select(
        *passthrough_cols,
        "start",
        posexplode_outer("fingerprints").alias("place", "fingerprint"),
    )
    width = array_of(widths, "int")[col("place")]
    return exploded.filter("fingerprint IS NOT NULL").select(
        *passthrough_cols, "start", width.alias("width"), "fingerprint"
    )


def join_within_radius(probes: DataFrame, indexed: DataFrame, radius: int) -> DataFrame:
    """Join each probe to every indexed ``fingerprint`` of the same ``width`` within the Hamming radius, as ``near``.

    Matching fingerprints differ by at most ``radius // 4`` bits in at least one of their four blocks. Each
    fingerprint is indexed under all values within that distance of its blocks, so there are no false negatives.
    A match may be returned up to four times.
    """
    flip_masks = [
        mask for mask in range(1 << BLOCK_BITS) if mask.bit_count() <= radius // BLOCKS
    ]
    entries = _explode_blocks(indexed.select("width", "fingerprint")).withColumn(
        "flip", explode(array_of(flip_masks, "bigint"))
    )
    buckets = entries.groupBy(expr("cell ^ flip AS cell")).agg(
        collect_set("fingerprint").alias("listed")
    )
    index = broadcast_if_small(storage.materialize(buckets), INDEX_BROADCAST_BYTES)
    candidates = (
        _explode_blocks(probes)
        .join(index, "cell")
        .select(*probes.columns, explode("listed").alias("near"))
    )
    return candidates.filter(f"bit_count(fingerprint ^ near) <= {radius}")


def entries_per_fingerprint(radius: int) -> int:
    """Return the number of index entries that :func:`join_within_radius` creates per fingerprint."""
    return BLOCKS * sum(
        mask.bit_count() <= radius // BLOCKS for mask in range(1 << BLOCK_BITS)
    )


def _feature_hash_sql(position: int) -> str:
    return f"word_{position} ^ (shiftright(word_{position - 1}, 1) & shiftright(shiftleft(word_{position}, 63), 63))"


def _explode_blocks(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.withColumn(
        "block", explode(array_of(range(BLOCKS), "int"))
    ).withColumn("cell", _block_key())


def _block_key() -> Column:
    block_value_sql = f"shiftrightunsigned(fingerprint, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}"
    return expr(
        f"shiftleft(bigint(width * {BLOCKS} + block), {BLOCK_BITS}) | ({block_value_sql})"
    )


class _FullAdderBuilder:
    """Builds SQL expressions for bitwise full adders, grouped into ``layers`` that depend only on earlier layers."""

    def __init__(self):
        self.layers: dict[int, list[str]] = defaultdict(list)
        self._depths: dict[str, int] = defaultdict(int)
        self._outputs: dict[tuple[str, str, str], tuple[str, str]] = {}

    def majority(self, inputs: list[str]) -> str:
        """Return the name of the column holding the bitwise majority of ``inputs``.

        After padding to 2**k - 1 inputs with equal numbers of zeros and ones, this is the top bit of their count.
        """
        n_padding = (1 << len(inputs).bit_length()) - 1 - len(inputs)
        return self._count(inputs + ["0L", "-1L"] * (n_padding // 2))[-1]

    def _count(self, inputs: list[str]) -> list[str]:
        """Count the inputs set at each bit position and return the count's binary digits, least significant first."""
        middle = len(inputs) // 2
        digits, carry = [], inputs[middle]
        if middle:
            for left, right in zip(
                self._count(inputs[:middle]), self._count(inputs[middle + 1 :])
            ):
                digit, carry = self._add(left, right, carry)
                digits.append(digit)
        return [*digits, carry]

    def _add(self, a: str, b: str, c: str) -> tuple[str, str]:
        if (a, b, c) not in self._outputs:
            digit, carry = self._outputs[a, b, c] = (
                f"digit_{len(self._outputs)}",
                f"carry_{len(self._outputs)}",
            )
            depth = self._depths[digit] = self._depths[carry] = 1 + max(
                self._depths[name] for name in (a, b, c)
            )
            self.layers[depth] += [
                f"{a} ^ {b} ^ {c} AS {digit}",
                f"({a} & {b}) | ({c} & ({a} | {b})) AS {carry}",
            ]
        return self._outputs[a, b, c]
