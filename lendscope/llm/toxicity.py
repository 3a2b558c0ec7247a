"""A toxicity classifier trained by weak supervision (data programming; Ratner et al., 2016).

1. Lexicon and regex labeling functions vote on every distinct text. If labels are provided, additional lexicons
   are mined from them.
2. A generative label model estimates the accuracies and correlations of the labeling functions from vote pattern
   counts, and assigns each text a probability of being toxic.
3. A sparse logistic regression on binary word and stem features is fitted to these soft labels. It may use any
   term in the corpus. Scoring uses only this classifier and the document text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    xxhash64,
)

from lendscope import storage
from lendscope.llm.frames import attach, broadcast_if_small, arrow_row_udf, clean_text
from lendscope.llm.label_model import LabelModel
from lendscope.llm.near_copies import find_near_duplicate_groups
from lendscope.llm.selection import filter_matched
from lendscope.llm.voters import (
    LABELING_FUNCTIONS,
    VoteEncoder,
    TermFinder,
    LabelingFunction,
    mine_labeling_functions,
    select_top_terms,
)

# The default labeling functions yield at most 3 * 2**16 (votes, label) combinations, and a few hundred in practice.
MAX_VOTE_PATTERNS = 200_000

# Minimum mean toxicity probability of the texts containing a term for it to be a candidate feature.
TERM_PRECISION = 0.6
# L1 regularisation strength, relative to the log loss summed over the training rows.
L1_PENALTY = 0.2
MAX_EPOCHS = 15


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier, with the labeling functions and label model used to train it."""

    intercept: float
    weights: dict[str, float]
    voters: Sequence[LabelingFunction]
    label_model: LabelModel

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that a document is toxic. Null and empty texts score as texts with no toxic terms.

        Weights are non-negative, so benign words around an insult do not lower the score.
        """
        intercept = self.intercept
        weights = self.weights
        finder = TermFinder(self.weights)

        def predict_probability(content: str) -> float:
            margin = intercept + math.fsum(
                weights[term] for term in finder.terms_in(content)
            )
            return 1 / (1 + math.exp(-margin))

        return arrow_row_udf(predict_probability, "double")(clean_text(text))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    *,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_training_rows: int = 20_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on a corpus. The optional ``labels`` (id and 0 or 1) may cover any subset of it.

    Lexicons are mined from all labeled texts, and the label model uses vote counts from all texts. The classifier
    is fitted on a hash-based stratified sample of up to about ``max_training_rows`` texts, half from each class. Its
    candidate features are the top terms of each sampled toxic text plus all lexicon terms, with no overall limit.

    Exact duplicates count once and take their majority label. Ties, nulls and other values are treated as unlabeled.
    Near-duplicates keep their own labels, but count once when ranking terms and fitting the label model. An empty
    corpus, or one with no toxicity signal, produces a model that gives every text a low score.
    """
    texts = documents.select(key, xxhash64(text), clean_text(text)).toDF(
        "id", "text_hash", "text"
    )
    duplicate_groups = find_near_duplicate_groups(texts)
    labeled = None
    if labels is not None:
        labeled = _labelled_texts(
            texts, labels.select(col(key).cast(texts.schema["id"].dataType), label)
        )
        labeling_functions = [
            *labeling_functions,
            *mine_labeling_functions(
                _lookup_texts(texts, _with_groups(labeled, duplicate_groups))
            ),
        ]
    if not 0 < len(labeling_functions) < 64:
        raise ValueError("between 1 and 63 voters are needed")

    text_votes = _with_groups(
        _compute_votes(texts, labeled, labeling_functions), duplicate_groups
    )
    label_model, soft_labels = _fit_label_model(
        text_votes, labeling_functions, max_training_rows
    )
    soft_labeled = attach(
        text_votes, soft_labels, votes=col("votes"), label=col("label")
    )
    selected = soft_labeled.filter(
        pmod("text_hash", lit(1 << 40)) < col("chance") * (1 << 40)
    )
    sample = storage.materialize(
        _lookup_texts(texts, storage.materialize(selected))
        .drop("id", "votes", "label")
        .distinct()
    )
    return ToxicityModel(
        *_fit_classifier(
            storage.repartition_if_small(sample, "text_hash"), labeling_functions
        ),
        labeling_functions,
        label_model,
    )


def _lookup_texts(texts: DataFrame, selected: DataFrame) -> DataFrame:
    return filter_matched(texts, selected, id=col("id"), text_hash=col("text_hash"))


def _with_groups(distinct_texts: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    return storage.materialize(
        distinct_texts.join(broadcast_if_small(duplicate_groups), "text_hash", "left")
    )


def _labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize the ``text_hash``, minimum ``id`` and majority label ``toxic`` of each labeled text."""
    valid_labels = (
        labels.toDF("id", "toxic")
        .filter("id IS NOT NULL AND toxic IN (0, 1)")
        .distinct()
    )
    labeled = attach(
        texts.drop("text"), storage.materialize(valid_labels), "inner", id=col("id")
    )
    toxic_rates = labeled.groupBy("text_hash").agg(
        F.min("id").alias("id"), avg("toxic").alias("share")
    )
    return storage.materialize(
        toxic_rates.filter("share != 0.5").selectExpr(
            "text_hash", "id", "int(share > 0.5) AS toxic"
        )
    )


def _compute_votes(
    texts: DataFrame,
    labeled: DataFrame | None,
    labeling_functions: Sequence[LabelingFunction],
) -> DataFrame:
    """Return the ``text_hash``, minimum ``id``, ``votes`` bitmask and ``label`` of each distinct text."""
    votes = arrow_row_udf(VoteEncoder(labeling_functions), "bigint")("text")
    text_votes = (
        texts.withColumn("votes", votes)
        .groupBy("text_hash", "votes")
        .agg(F.min("id").alias("id"))
    )
    if labeled is None:
        return text_votes.withColumn("label", lit(None).cast("int"))
    labels = broadcast_if_small(labeled.selectExpr("text_hash", "toxic AS label"))
    return text_votes.join(labels, "text_hash", "left")


def _fit_label_model(
    text_votes: DataFrame, labeling_functions: Sequence[LabelingFunction], max_rows: int
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with a lookup table keyed by ``votes`` and ``label``.

    The table holds the soft label ``toxic`` and the sampling rate ``chance``.
    """
    n_groups = count_distinct(coalesce("copy_group", "text_hash")).alias("n_groups")
    vote_patterns = text_votes.groupBy("votes", "label").agg(
        count("*").alias("count"), n_groups
    )
    rows = storage.collect_bounded(vote_patterns, MAX_VOTE_PATTERNS, "vote patterns")
    rows.sort(key=str)
    votes = (
        np.array([row.votes for row in rows], np.int64)[:, None]
        >> np.arange(len(labeling_functions))
        & 1
    )
    counts = np.array([row["count"] for row in rows])
    labels = np.array([row.label for row in rows], float)
    initial_probs = (votes * [lf.trust for lf in labeling_functions]).max(
        axis=1, initial=0.001
    )
    model = LabelModel.fit(
        votes, np.array([row.n_groups for row in rows]), initial_probs, labels
    )

    toxic_probs = np.where(np.isnan(labels), model.posterior(votes), labels)
    class_sizes = np.where(
        toxic_probs >= 0.5,
        counts[toxic_probs >= 0.5].sum(),
        counts[toxic_probs < 0.5].sum(),
    )
    sampling_rates = np.minimum(1, max_rows / 2 / class_sizes)
    soft_labels = [
        (row.votes, row.label, *values)
        for row, *values in zip(rows, toxic_probs, sampling_rates)
    ]
    schema = "votes bigint, label int, toxic double, chance double"
    return model, storage.create_local_df(text_votes.sparkSession, soft_labels, schema)


def _fit_classifier(
    sample: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> tuple[float, dict[str, float]]:
    # Skip the prefilter terms of regex labeling functions, such as "you", which are not toxic on their own.
    lexicon_terms = sorted(
        term for lf in labeling_functions if not lf.pattern for term in lf.terms
    )
    terms = list(
        dict.fromkeys([*select_top_terms(sample, TERM_PRECISION), *lexicon_terms])
    )
    term_indices_udf = arrow_row_udf(TermFinder(terms).places_in, "array<int>")
    examples = (
        sample.withColumn("present", term_indices_udf("text"))
        .groupBy("present", "toxic", "chance")
        .count()
        .collect()
    )
    intercept, weights = _fit_sparse_logistic(sorted(examples), len(terms))
    return intercept, {term: weight for term, weight in zip(terms, weights) if weight}


def _fit_sparse_logistic(
    examples: list[Row], n_terms: int
) -> tuple[float, list[float]]:
    """Fit an L1-regularised logistic regression with non-negative term weights by coordinate descent.

    The highest-confidence terms are updated first.
    """
    # One pseudo-observation with low toxicity keeps the intercept finite and low when the data is uninformative.
    targets = np.array([example.toxic for example in examples] + [0.1])
    sample_weights = np.array(
        [example["count"] / example.chance for example in examples] + [1.0]
    )
    sample_weights *= (
        sum(example["count"] for example in examples) + 1
    ) / sample_weights.sum()
    rows_by_term = [[] for _ in range(n_terms)]
    for i, example in enumerate(examples):
        for j in example.present:
            rows_by_term[j].append(i)
    columns = [np.arange(len(targets)), *(np.array(rows, int) for rows in rows_by_term)]

    weights = [0.0] * len(columns)
    margins = np.zeros(len(targets))
    for _ in range(MAX_EPOCHS):
        for j, rows in enumerate(columns):
            probs = 1 / (1 + np.exp(-margins[rows]))
            gradient = sample_weights[rows] @ (targets[rows] - probs) - (
                L1_PENALTY if j else 0
            )
            step = min(
                max(
                    gradient / (sample_weights[rows] @ (probs * (1 - probs)) + 1e-3),
                    -1.5,
                ),
                1.5,
            )
            step = float(max(step, -weights[j]) if j else step)
            weights[j] += step
            margins[rows] += step
    return weights[0], weights[1:]
