"""Toxicity labeling functions: hand-written lexicons and regexes, and lexicons mined from a small labeled set."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
    struct,
)

from lendscope import storage
from lendscope.llm.frames import attach, arrow_row_udf


class LabelingFunction(NamedTuple):
    """A rule that fires when a text contains one of ``terms`` (if given) and matches ``pattern`` (if given).

    ``trust`` is an initial estimate of its precision, used to initialise the label model.
    """

    name: str
    terms: frozenset[str] = frozenset()
    pattern: re.Pattern | None = None
    trust: float = 0.8


def _make_labeling_function(
    name: str, terms: str = "", pattern: str | None = None, trust: float = 0.8
) -> LabelingFunction:
    return LabelingFunction(
        name, frozenset(terms.split()), re.compile(pattern) if pattern else None, trust
    )


# Abusive words and phrases. Terms given alongside a pattern act as a prefilter, so most texts skip the regex.
LABELING_FUNCTIONS = (
    _make_labeling_function(
        "name_calling",
        "cretin fool idiot idiots imbecile jerk loser losers moron morons",
    ),
    _make_labeling_function(
        "belittling", "brainless clown dumb pathetic stupid worthless"
    ),
    _make_labeling_function(
        "dehumanising", "disgusting filth scum subhuman trash vermin"
    ),
    _make_labeling_function(
        "profanity", "asshole bastard bitch bullshit fuck fucking shit"
    ),
    _make_labeling_function(
        "foreign_insults",
        "abruti arschloch connard dummkopf estúpido gilipollas idiota salaud trottel",
    ),
    _make_labeling_function(
        "threat",
        "beat hurt kill",
        r"(?i)\b(i will|i'll|gonna) (beat|hurt|kill) you\b|\bkill yourself\b",
    ),
    _make_labeling_function(
        "dismissal",
        "hell nobody shut",
        r"(?i)\b(go to hell|nobody (likes|wants) you|shut up)\b",
    ),
    _make_labeling_function(
        "personal_attack",
        "you",
        r"(?i)\byou( are|'re)( such)? (an? )?(disgrace|failure|joke|ugly|useless)\b",
    ),
    _make_labeling_function(
        "masked_profanity", "ck tch hole", r"(?i)\b(f\*+ck|b\*+tch|a\*+hole)"
    ),
    _make_labeling_function("shouting", pattern=r"!(?<=[A-Z]{4}!)", trust=0.1),
    _make_labeling_function("exclamations", pattern=r"!!", trust=0.1),
)

WORD = re.compile(r"\w+")
# Lengths of the word prefixes used as stems (e.g. "idio*") to match inflections and compounds.
STEM_LENGTHS = (4, 5, 6)

# Mined terms are split round-robin across this many labeling functions, so their votes can corroborate each other.
NUM_MINED_LEXICONS = 5
# A mined term must reach MINED_PRECISION and rank among the top terms of at least MIN_SUPPORT examples.
MINED_PRECISION = 0.8
MIN_SUPPORT = 3
TOP_TERMS_PER_EXAMPLE = 6


def expand_with_stems(words: set[str]) -> set[str]:
    """Return the words together with their prefix stems."""
    return words.union(
        *(
            [stem + "*" for stem in {word[:n] for word in words if len(word) > n}]
            for n in STEM_LENGTHS
        )
    )


def extract_words(text: str) -> set[str]:
    """Return the distinct lowercased words in a text."""
    return set(WORD.findall(text.lower()))


class TermFinder:
    """Finds vocabulary terms in texts. Words are filtered by prefix before being stemmed and matched."""

    def __init__(self, terms: Iterable[str]):
        self._places = {term: i for i, term in enumerate(terms)}
        self._beginnings = {term[: STEM_LENGTHS[0]] for term in self._places}

    def terms_in(self, text: str) -> set[str]:
        prefixes = self._beginnings
        prefix_len = STEM_LENGTHS[0]
        return self._places.keys() & expand_with_stems(
            {word for word in extract_words(text) if word[:prefix_len] in prefixes}
        )

    def places_in(self, text: str) -> list[int]:
        """Return the sorted vocabulary indices of the terms found in the text."""
        return sorted(map(self._places.get, self.terms_in(text)))


class VoteEncoder:
    """Encodes the votes on a text as a bitmask in which bit n is set if the n-th labeling function fires."""

    def __init__(self, labeling_functions: Sequence[LabelingFunction]):
        self._voters = labeling_functions
        self._finder = TermFinder(
            term for lf in labeling_functions for term in lf.terms
        )

    def __call__(self, text: str) -> int:
        terms = self._finder.terms_in(text)
        return sum(
            1 << i
            for i, lf in enumerate(self._voters)
            if not (lf.terms and terms.isdisjoint(lf.terms))
            and (not lf.pattern or lf.pattern.search(text))
        )


def find_predictive_terms(examples: DataFrame, min_precision: float) -> DataFrame:
    """Materialize each ``term`` that predicts toxicity, with confidence ``sureness`` and document count ``n_texts``.

    ``examples`` has the columns ``text``, ``toxic`` (0 to 1) and ``copy_group`` (null if there are no near-duplicates).
    Confidence is the Wilson lower bound on the toxic fraction of the examples containing the term. Each near-duplicate
    group counts once in that fraction; otherwise benign words in a heavily duplicated toxic text would outrank all
    insults.
    """
    term_groups = _explode_terms(examples, "toxic", "copy_group").groupBy(
        "term", "copy_group"
    )
    term_groups = term_groups.agg(
        count("*").alias("n_texts"), avg("toxic").alias("toxic")
    )
    by_term = term_groups.withColumn(
        "n", expr("if(copy_group IS NULL, n_texts, 1)")
    ).groupBy("term")
    term_stats = by_term.agg(
        *map(
            expr,
            ("sum(n_texts) AS n_texts", "sum(n) AS n", "round(sum(n * toxic), 3) AS k"),
        )
    )
    predictive_terms = term_stats.filter(
        f"term != '' AND n_texts >= {MIN_SUPPORT} AND k >= {min_precision} * n"
    )
    wilson_bound_sql = "(k + 2 - 2 * sqrt(k * (n - k) / n + 1)) / (n + 4) AS sureness"
    return storage.materialize(
        predictive_terms.selectExpr("term", wilson_bound_sql, "n_texts")
    )


def select_top_terms(
    examples: DataFrame, min_precision: float, min_support: int = 1
) -> list[str]:
    """Return the terms ranked among the top terms of at least ``min_support`` toxic examples, by descending confidence.

    Candidates come from :func:`find_predictive_terms`, and examples are identified by ``text_hash``. Terms are ranked
    within each example, so one example's terms cannot displace another's.
    """
    example_terms = _explode_terms(examples.filter("toxic >= 0.5"), "text_hash")
    example_terms = attach(
        example_terms,
        find_predictive_terms(examples, min_precision),
        "inner",
        term=col("term"),
    )
    ranked = sort_array(collect_set(struct(-col("sureness"), -col("n_texts"), "term")))
    top_terms = example_terms.groupBy("text_hash").agg(
        F.slice(ranked, 1, TOP_TERMS_PER_EXAMPLE).alias("ranks")
    )
    supported_terms = (
        top_terms.select(explode("ranks").alias("rank"))
        .groupBy("rank")
        .count()
        .filter(f"count >= {min_support}")
    )
    return [rank.term for rank in sorted(row.rank for row in supported_terms.collect())]


def mine_labeling_functions(examples: DataFrame) -> list[LabelingFunction]:
    """Mine lexicons from examples with a 0/1 ``toxic`` label, to cover abuse that the hand-written lexicons miss.

    Rare words in a heavily duplicated toxic text look as predictive as its insults. To filter them out, each toxic
    example contributes only its few highest-confidence terms, and a term needs support from several examples.
    """
    lexicon = select_top_terms(examples, MINED_PRECISION, MIN_SUPPORT)
    return [
        LabelingFunction(f"mined_{i}", frozenset(lexicon[i::NUM_MINED_LEXICONS]))
        for i in range(min(NUM_MINED_LEXICONS, len(lexicon)))
    ]


def _explode_terms(examples: DataFrame, *passthrough_cols: str) -> DataFrame:
    terms = arrow_row_udf(
        lambda text: " ".join(expand_with_stems(extract_words(text))), "string"
    )("text")
    return examples.select(*passthrough_cols, terms.alias("terms")).selectExpr(
        *passthrough_cols, "explode(split(terms, ' ')) AS term"
    )
