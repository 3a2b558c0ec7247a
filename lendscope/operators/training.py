"""Binary classifiers that are fitted, saved and applied together with their preprocessors."""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, pmod, when, xxhash64

from lendscope import storage
from lendscope.functions import confusion
from lendscope.functions.sql import double
from lendscope.operators import shapley
from lendscope.operators.learners import BoostedTrees, LogisticModel
from lendscope.operators.preparation import PREPROCESSORS, Preprocessor
from lendscope.operators.ranking import ranking_metrics
from lendscope.schema import INPUTS, KEY, EmptyDatasetError
from lendscope.settings import Backend

# Target MIN_ROWS_PER_PART rows per partition up to DEFAULT_PARTITIONS partitions, and add more only to stay
# within MAX_ROWS_PER_PARTITION. Trees sample per partition, so partitioning must not depend on the cluster
# or the file layout.
MIN_ROWS_PER_PART = 10_000
DEFAULT_PARTITIONS = 256
MAX_ROWS_PER_PARTITION = 500_000

_MODEL_FAMILIES = {"logistic": LogisticModel, "boosted_trees": BoostedTrees}


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed ``rows`` with ``label``, ``weight`` and ``features`` columns, reusable across fits.

    Rows are partitioned and sorted by a hash of their content, then checkpointed. Iterative fits therefore
    do not recompute the preprocessing, and sampling is deterministic on any cluster, even if a partition
    has to be reread after an executor is lost.
    """

    preparation: Preprocessor
    rows: DataFrame

    @classmethod
    def build(
        cls,
        loans: DataFrame,
        label: str,
        preparation: Preprocessor,
        *,
        balance_classes: bool = False,
        max_rows: int = 0,
        sizes: tuple[int, int] | None = None,
        fixed_order: bool = True,
    ) -> Self:
        """Preprocess loans whose ``label`` is 0 or 1, optionally with balanced class weights.

        Inputs larger than ``max_rows`` are downsampled to about that size by a hash of the loan ID; 0 disables
        the limit. Pass precomputed :func:`class_sizes` as ``sizes`` to avoid a scan. A single logistic fit reads
        the rows once without sampling, so it can disable ``fixed_order`` and skip the checkpoint.
        """
        negatives, positives = sizes or class_sizes(loans, label)
        row_count = negatives + positives
        if not row_count:
            raise EmptyDatasetError("the training set")
        class_size = when(col(label) == 1, positives).otherwise(negatives)
        weight = row_count / (2.0 * class_size) if balance_classes else lit(1.0)
        loans = loans.withColumn("_draw", xxhash64(*INPUTS, label))
        if row_count > max_rows > 0:
            hash_bucket = pmod(
                xxhash64(KEY if KEY in loans.columns else "_draw"), lit(row_count)
            )
            loans = loans.filter(hash_bucket < max_rows)
            row_count = max_rows

        num_partitions = math.ceil(
            max(
                min(row_count / MIN_ROWS_PER_PART, DEFAULT_PARTITIONS),
                row_count / MAX_ROWS_PER_PARTITION,
            )
        )
        columns = col(label).alias("label"), weight.alias("weight"), "features"
        if not fixed_order:
            parallelism = loans.sparkSession.sparkContext.defaultParallelism
            num_tasks = min(
                num_partitions,
                parallelism
                * math.ceil(row_count / MAX_ROWS_PER_PARTITION / parallelism),
            )
            return cls(
                preparation,
                preparation.transform(loans.repartition(num_tasks), [label]).select(
                    *columns
                ),
            )
        partitioned_df = (
            preparation.transform(loans, [label, "_draw"])
            .repartition(num_partitions, "_draw")
            .sortWithinPartitions("_draw")
        )
        return cls(preparation, storage.checkpoint(partitioned_df.select(*columns)))


@dataclass(frozen=True)
class Classifier:
    """A fitted model bundled with its preprocessor and backend settings."""

    preparation: Preprocessor
    backend: Backend
    model: LogisticModel | BoostedTrees

    @classmethod
    def fit(cls, training_set: TrainingSet, backend: Backend, seed: int = 42) -> Self:
        """Fit a classifier on the training set using the given backend."""
        preprocessor = training_set.preparation
        num_features = len(preprocessor.predictors)
        if backend.kind == "logistic":
            model = LogisticModel.fit(
                training_set.rows,
                num_features,
                backend.penalty,
                standardize=not preprocessor.on_one_scale,
            )
        else:
            model = BoostedTrees.fit(training_set.rows, num_features, backend, seed)
        return cls(preprocessor, backend, model)

    def predict(self, loans: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the ``probability`` of class 1, even for loans with missing or unseen values."""
        return self.model.with_probability(
            self.preparation.transform(loans, keep_cols)
        ).select(*keep_cols, "probability")

    def explain(self, loans: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, ``contribution`` and ``base_value`` per loan and raw or engineered ``feature``.

        A contribution is the sum of the exact Shapley values of the predictors that encode the feature. A loan's
        contributions and the base value add up to the log-odds of the probability from :meth:`predict`.
        """
        sources = {
            f"_predictor_{index}": predictor.source
            for index, predictor in enumerate(self.preparation.predictors)
        }
        model = self.model.as_stored(loans.sparkSession, list(sources))
        columns = [
            col("features")[index].alias(name) for index, name in enumerate(sources)
        ]
        effects_df, shap_exprs = shapley.build_shap_expressions(
            self.preparation.transform(loans, keep_cols).select(*keep_cols, *columns),
            [model],
        )
        terms_by_source = defaultdict(list)
        for name, source in sources.items():
            terms_by_source[source].append(shap_exprs.get((model.model_id, name), "0D"))
        stack_args = ", ".join(
            f"'{source}', {' + '.join(terms)}"
            for source, terms in terms_by_source.items()
        )
        return effects_df.select(
            *keep_cols,
            expr(
                f"stack({len(terms_by_source)}, {stack_args}) AS (feature, contribution)"
            ),
            expr(f"{double(shapley.base_value(model))} AS base_value"),
        )

    def importances(self) -> dict[str, float]:
        """Return each input's or feature's share of total gain in descending order; empty for non-tree models."""
        gains = Counter()
        if isinstance(self.model, BoostedTrees):
            for predictor, gain in zip(
                self.preparation.predictors, self.model.importances(), strict=True
            ):
                gains[predictor.source] += gain
        return dict(gains.most_common())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, its preprocessor and a manifest to ``folder``."""
        self.preparation.save(spark, folder)
        self.model.save(spark, folder)
        manifest = {
            "preparation": self.preparation.kind,
            "backend": asdict(self.backend),
        }
        storage.write_json(spark, f"{folder}/classifier.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved classifier, which predicts the same probabilities as the original."""
        manifest = storage.read_json(spark, f"{folder}/classifier.json")
        backend = Backend(**manifest["backend"])
        preprocessor = PREPROCESSORS[manifest["preparation"]].load(spark, folder)
        return cls(
            preprocessor, backend, _MODEL_FAMILIES[backend.kind].load(spark, folder)
        )


def class_sizes(rows: DataFrame, label: str) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(rows.agg(count_if(col(label) == 0), count_if(col(label) == 1)).first())


def held_out_metrics(predictions: DataFrame, label: str) -> dict:
    """Compute ranking, probability and confusion metrics over the labelled rows, at a threshold of 0.5."""
    scores_df = predictions.select(
        col("probability").alias("score"), col(label).alias("label")
    )
    confusion_metrics = confusion.metrics(
        "precision", "recall", "balanced_accuracy", "mcc"
    )
    return ranking_metrics(scores_df).withColumns(confusion_metrics).first().asDict()
