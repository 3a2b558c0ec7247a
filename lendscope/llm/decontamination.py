"""Finding benchmark items inside training documents, with built-in functions only.

The similarity of a document to an item is the largest weighted share of the item's distinct shingles that one span
holds, a span being a fifth longer than the item. A shingle weighs less the more items have it, so a template that
many items share convicts no document.

Every shingle is indexed by the SimHash of a window that lies within it, and documents are fingerprinted at every
word. So each shingle that a document holds is a hit, whatever was edited around it. The hits bound a span's
similarity from above, and each span that could reach ``threshold`` is compared exactly. The result is that of
comparing all spans with all items; the Hamming radius adds hits, but never changes it.

Words are runs of letters and digits in lower case, so case, punctuation and layout do not matter. An item shorter
than a shingle is its own only shingle. Items and documents that are null or have no words match nothing. Each row
is judged by its own text, also where ids repeat or are null.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from lendscope import storage
from lendscope.functions.sql import array_of
from lendscope.llm import simhash
from lendscope.llm.frames import attach, clean_text
from lendscope.llm.selection import filter_matched, filter_unmatched

# The window widths, in words. They are odd, so that no bit of a fingerprint is ever tied.
WINDOW_WIDTHS = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)
# Bounds on a similarity leave this much room for rounding.
EPSILON = 1e-8
# A benchmark whose index would list more fingerprints is searched in several passes, a share of the items in each.
INDEX_ENTRIES_PER_PASS = 12_000_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 7,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """A stored table of the items of ``benchmark`` (``item_id``, ``text``) that each document holds.

    A row has the document's id and ``text_hash``, the ``item_id``, the best ``similarity``, and ``first_word``,
    where its first shingle stands (from 0; the earliest of equally good spans). Repeats give one row.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or radius < 0:
        raise ValueError(
            "the threshold must lie in (0, 1], with shingles of a word or more and a radius of 0 or more"
        )
    named = benchmark.select("item_id", _tokenize("text").alias("words")).withColumn(
        "item", xxhash64("words")
    )
    shingles = _weighted_shingles(named, shingle_words)
    texts = documents.select(key, xxhash64(text), text).toDF("id", "text_hash", "text")

    places = _find_candidates(
        texts, shingles, shingle_words, threshold, radius
    ).groupBy("id", "text_hash")
    places = storage.materialize(
        places.agg(collect_set(struct("item", "length", "begin")).alias("places"))
    )
    suspects = filter_matched(texts, places, id=col("id"), text_hash=col("text_hash"))
    compared = _score_candidates(suspects, _group_by_weight(shingles), shingle_words)
    best = expr("max(struct(similarity, -first_word, first_word)) AS best")
    leaks = (
        compared.groupBy("id", "text_hash", "item")
        .agg(best)
        .filter(col("best.similarity") >= threshold)
    )
    names = storage.materialize(named.select("item", "item_id").distinct())
    leaks = attach(storage.materialize(leaks), names, item=col("item"))
    columns = (
        col("id").alias(key),
        "text_hash",
        "item_id",
        "best.similarity",
        "best.first_word",
    )
    return storage.materialize(leaks.select(*columns))


def flag_leaks(
    documents: DataFrame, leaks: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` and the best ``similarity`` (0 without a leak) to each row."""
    summary = leaks.groupBy(col(key).alias("id"), "text_hash").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    flagged = attach(
        documents, storage.materialize(summary), id=col(key), text_hash=xxhash64(text)
    )
    return flagged.withColumns(
        {
            "contaminated": col("similarity").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
            "similarity": zeroifnull("similarity"),
        }
    )


def drop_leaks(
    documents: DataFrame, leaks: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows without a leak, unchanged."""
    leaking = storage.materialize(
        leaks.select(col(key).alias("id"), "text_hash").distinct()
    )
    return filter_unmatched(documents, leaking, id=col(key), text_hash=xxhash64(text))


def _tokenize(text: str) -> Column:
    return regexp_extract_all(lower(clean_text(text)), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _shingles(shingle_words: int) -> Column:
    """The shingles of ``words``, no longer than the ``length`` of the item in question."""
    size = f"least(length, {shingle_words})"
    starts = f"sequence(1, greatest(size(words) - {size} + 1, 1))"
    return expr(
        f"transform({starts}, start -> array_join(slice(words, start, {size}), ' '))"
    )


def _span_words() -> Column:
    """A fifth more than the item's ``length`` leaves room for inserted words."""
    return expr("int(length + 2 * (length DIV 10))")


def _weighted_shingles(named: DataFrame, shingle_words: int) -> DataFrame:
    """Each distinct ``shingle`` of each ``item`` of some ``length``. Its ``weight`` is the inverse item frequency."""
    items = named.selectExpr("item", "words", "size(words) AS length").filter(
        "length > 0"
    )
    items = storage.materialize(items.distinct())
    held = items.select(
        "item",
        "length",
        explode(array_distinct(_shingles(shingle_words))).alias("shingle"),
    )
    common = storage.materialize(held.groupBy("shingle").count().filter("count > 1"))
    weight = log1p(items.count() / coalesce("count", lit(1))).alias("weight")
    return storage.materialize(
        attach(held, common, shingle=col("shingle")).select(*held.columns, weight)
    )


def _group_by_weight(shingles: DataFrame) -> DataFrame:
    """Per ``item`` its shingles in ``tiers`` of equal weight."""
    tiers = (
        shingles.groupBy("item", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item")
    )
    return storage.materialize(
        tiers.agg(collect_list(struct("weight", "shingles")).alias("tiers"))
    )


def _build_window_index(
    shingles: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Per ``item`` the fingerprints (``near``) of its shingles, with their ``width`` and ``share`` of its weight.

    The rarest are each an ``anchor``, so many of them that the others together stay below the threshold.
    """
    own = Window.partitionBy("item")
    whole = F.sum("weight").over(own)
    reached = (
        F.sum("weight").over(own.orderBy("weight", length("shingle"), "shingle"))
        / whole
    )
    widths = [width for width in WINDOW_WIDTHS if width <= shingle_words]
    fitting = F.filter(array_of(widths, "int"), lambda width: width <= col("length"))
    marks = {
        "share": col("weight") / whole,
        "anchor": reached >= threshold - EPSILON,
        "widest": array_max(fitting),
    }
    marked = shingles.withColumns({**marks, "words": split("shingle", " ")})
    windows = simhash.window_fingerprints(marked, ["item", "length", *marks], widths, 1)
    windows = windows.filter("start = 0 AND width = widest").withColumnRenamed(
        "fingerprint", "near"
    )
    totals = F.sum("share").alias("share"), bool_or("anchor").alias("anchor")
    return storage.materialize(
        windows.groupBy("item", "length", "width", "near").agg(*totals)
    )


def _match_windows(texts: DataFrame, windows: DataFrame, radius: int) -> DataFrame:
    """A row for each ``start`` of a window in a document and each indexed fingerprint that is ``near`` its own."""
    n_windows, widths = windows.agg(count("*"), collect_set("width")).first()
    worded = texts.withColumn("words", _tokenize("text"))
    probes = simhash.window_fingerprints(
        worded, ["id", "text_hash"], sorted(widths) or [1], 1
    )
    indexed = windows.selectExpr("width", "near AS fingerprint")
    passes = math.ceil(
        (n_windows or 1)
        * simhash.entries_per_fingerprint(radius)
        / INDEX_ENTRIES_PER_PASS
    )
    shares = [
        indexed.filter(pmod(xxhash64("fingerprint"), lit(passes)) == turn)
        for turn in range(passes)
    ]
    hits = [
        simhash.join_within_radius(probes, share, radius).drop("fingerprint").distinct()
        for share in shares
    ]
    return reduce(DataFrame.union, map(storage.materialize, hits))


def _find_candidates(
    texts: DataFrame,
    shingles: DataFrame,
    shingle_words: int,
    threshold: float,
    radius: int,
) -> DataFrame:
    """Rows of a document's ``id`` and ``text_hash``, an ``item``, its ``length``, and where a span would ``begin``.

    A span loses nothing by beginning at its first shingle of the item, so only those that begin at a hit are tried.
    """
    windows = _build_window_index(shingles, shingle_words, threshold)
    hits = _match_windows(texts, windows, radius)
    same_window = {"width": col("width"), "near": col("near")}
    # Going through the anchors spares a document with a common phrase a row for each item that has the phrase.
    anchored = attach(hits, windows.filter("anchor"), "inner", **same_window).select(
        "text_hash", "item"
    )
    paired = attach(
        hits,
        storage.materialize(anchored.distinct()),
        "inner",
        text_hash=col("text_hash"),
    )
    matched = attach(paired, windows, "inner", item=col("item"), **same_window)
    in_span = (
        Window.partitionBy("id", "text_hash", "item")
        .orderBy(col("start") / _span_words())
        .rangeBetween(0, 1)
    )
    hopeful = matched.withColumn("bound", F.sum("share").over(in_span)).filter(
        col("bound") >= threshold - EPSILON
    )
    return hopeful.selectExpr("id", "text_hash", "item", "length", "start AS begin")


def _score_candidates(
    suspects: DataFrame, weighted: DataFrame, shingle_words: int
) -> DataFrame:
    """For each of a document's ``places``: the ``item``, its exact ``similarity`` there, and its ``first_word``."""
    placed = suspects.withColumn("words", _tokenize("text")).select(
        "id", "text_hash", "words", inline("places")
    )
    spans = placed.withColumn(
        "words", F.slice("words", col("begin") + 1, _span_words())
    )
    both = attach(
        spans.withColumn("held", _shingles(shingle_words)),
        weighted,
        "inner",
        item=col("item"),
    )
    found = "aggregate(tiers, 0D, (sum, tier) -> sum + tier.weight * size(array_intersect(tier.shingles, held)))"
    whole = (
        "aggregate(tiers, 0D, (sum, tier) -> sum + tier.weight * size(tier.shingles))"
    )
    first = "begin + array_position(held, get(array_intersect(held, flatten(tiers.shingles)), 0)) - 1"
    similarity = f"round({found} / {whole}, 9) AS similarity"
    return both.selectExpr(
        "id", "text_hash", "item", similarity, f"{first} AS first_word"
    )
