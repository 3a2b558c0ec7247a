"""Preprocessors that convert loans into numeric classifier inputs. Each can be saved with its model."""

import math
import sys
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, nvl

from lendscope import storage
from lendscope.concurrency import run_concurrently
from lendscope.functions.categories import BANDS
from lendscope.functions.codegen import split_codegen_methods
from lendscope.functions.sql import double
from lendscope.operators.binning import EvidenceWeights
from lendscope.operators.distributions import quantile_lists
from lendscope.operators.features import NUMERIC_FEATURES, ScoreStatistics, add_features
from lendscope.operators.joins import look_up_text
from lendscope.schema import INPUTS, NUMERIC_INPUTS, TEXT_INPUTS, require_columns
from lendscope.settings import Backend

# A category gets its own index if it occurs in at least one in this many rows.
ROWS_PER_RARE_VALUE = 200


class Predictor(NamedTuple):
    """A numeric model input: its source loan column or feature, and the SQL expression that computes it."""

    source: str
    sql: str


class Preprocessor(ABC):
    """Converts loans into finite predictors. ``on_one_scale`` indicates whether they share a comparable scale."""

    kind: ClassVar[str]
    on_one_scale: ClassVar[bool] = False

    @property
    @abstractmethod
    def predictors(self) -> list[Predictor]:
        """The predictors, defined over the columns returned by :meth:`enrich`."""

    def enrich(self, loans_df: DataFrame) -> DataFrame:
        """Add the columns that the predictors depend on."""
        return add_features(loans_df, ScoreStatistics())

    def transform(
        self, loans_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Select ``passthrough_cols`` and assemble the predictors into a ``features`` array."""
        features = expr(
            f"array({', '.join(predictor.sql for predictor in self.predictors)})"
        )
        return self.enrich(loans_df).select(
            *passthrough_cols, split_codegen_methods(features).alias("features")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted parameters."""
        storage.write_json(spark, f"{path}/preparation.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a preprocessor written by :meth:`save`."""
        return cls(**storage.read_json(spark, f"{path}/preparation.json"))


@dataclass(frozen=True)
class AllFeaturesPreprocessor(Preprocessor):
    """Encodes all 13 inputs and 21 derived features.

    Numeric nulls are imputed with the median, and inputs also get a missing indicator. Trees use unscaled values.
    A ``linear`` model uses ``atan((value - median) / (p95 - p5))``, which is monotonic and nearly linear for
    typical values but prevents outliers from dominating the fit.

    Categorical inputs are count-encoded, using a materialized table of training counts for every value, and
    index-encoded: from 1 for frequent categories, 0 for all others and -1 for null. For a linear model, the
    indices are one-hot encoded.
    """

    kind = "all_features"
    statistics: ScoreStatistics
    scales: Mapping[str, Sequence[float]]
    common_values: Mapping[str, Sequence[str]]
    value_counts: DataFrame
    linear: bool = True

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Compute the score statistics, each numeric column's exact median and scale, and the category counts."""
        require_columns(train_df.columns, INPUTS, "the loan table")
        statistics = ScoreStatistics.fit(train_df)
        enriched_df = add_features(train_df, statistics)
        categorical_cols = [*TEXT_INPUTS, *BANDS]
        unpivoted_df = enriched_df.unpivot(
            [], categorical_cols, "feature", "value"
        ).filter("value IS NOT NULL")
        scales, counts_df = run_concurrently(
            train_df.sparkSession,
            lambda: _compute_robust_scales(
                enriched_df, [*NUMERIC_INPUTS, *NUMERIC_FEATURES]
            ),
            lambda: storage.materialize(
                unpivoted_df.groupBy("feature", "value").count()
            ),
        )
        return cls(
            statistics,
            scales,
            _frequent_categories(counts_df, categorical_cols, statistics.rows),
            counts_df,
        )

    def suited_to(self, backend: Backend) -> Self:
        """Return a copy with the same fitted parameters and the encoding appropriate for the backend."""
        return replace(self, linear=backend.kind == "logistic")

    @property
    def predictors(self) -> list[Predictor]:
        predictors = []
        for name, (median, scale) in self.scales.items():
            imputed_sql = f"coalesce({name}, {double(median)})"
            scaled_sql = f"atan(({imputed_sql} - {double(median)}) / {double(scale)})"
            predictors.append(
                Predictor(name, scaled_sql if self.linear else imputed_sql)
            )
        predictors += [
            Predictor(name, f"double({name} IS NULL)") for name in NUMERIC_INPUTS
        ]
        predictors += [
            Predictor(name, f"log1p(zeroifnull({name}_count))") for name in TEXT_INPUTS
        ]
        for name, categories in self.common_values.items():
            indicators = [
                f"{name}_no = {index}" for index in (-1, *range(1, len(categories) + 1))
            ]
            predictors += [
                Predictor(name, f"double({sql})")
                for sql in (indicators if self.linear else [f"{name}_no"])
            ]
        return predictors

    def enrich(self, loans_df: DataFrame) -> DataFrame:
        index_cols = {
            f"{name}_no": nvl(
                array_position(lit(list(categories)).cast("array<string>"), col(name)),
                lit(-1),
            )
            for name, categories in self.common_values.items()
        }
        require_columns(loans_df.columns, INPUTS, "the loan table")
        count_encoded_df = look_up_text(
            loans_df, self.value_counts, TEXT_INPUTS, "count"
        )
        # The category indices share a projection with all features, which is too large for one generated method.
        index_cols = {
            name: split_codegen_methods(index_col)
            for name, index_col in index_cols.items()
        }
        return add_features(count_encoded_df, self.statistics).withColumns(index_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_table(self.value_counts, f"{path}/value_counts")
        Preprocessor.save(replace(self, value_counts=None), spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        loaded = super().load(spark, path)
        counts_df = spark.read.parquet(f"{path}/value_counts")
        return replace(
            loaded,
            statistics=ScoreStatistics(**loaded.statistics),
            value_counts=counts_df,
        )


@dataclass(frozen=True)
class StandardizingPreprocessor(Preprocessor):
    """Converts selected numeric inputs and row-wise features to z-scores. Nulls and constant columns map to 0."""

    kind = "standardized"
    on_one_scale = True
    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, feature_names: Sequence[str]) -> Self:
        """Compute means and population standard deviations, ignoring nulls. Both are null if either overflows."""
        moments_df = add_features(train_df, ScoreStatistics()).selectExpr(
            *(
                f"array(avg({name}), stddev_pop({name})) AS {name}"
                for name in feature_names
            )
        )
        stats = {
            name: (
                moments
                if None not in moments and math.isfinite(sum(moments))
                else (None, None)
            )
            for name, moments in moments_df.first().asDict().items()
        }
        return cls(
            {name: stats[name][0] for name in feature_names},
            {name: stats[name][1] for name in feature_names},
        )

    @property
    def predictors(self) -> list[Predictor]:
        return [
            Predictor(
                name,
                f"coalesce(try_divide({name} - {double(mean)}, {double(self.deviations[name])}), 0D)",
            )
            for name, mean in self.means.items()
        ]


@dataclass(frozen=True)
class PassthroughPreprocessor(Preprocessor):
    """Passes selected numeric inputs and row-wise features through. Trees only: nulls become the lowest double."""

    kind = "as_they_are"
    features: Sequence[str]

    @property
    def predictors(self) -> list[Predictor]:
        return [
            Predictor(name, f"coalesce({name}, {double(-sys.float_info.max)})")
            for name in self.features
        ]


@dataclass(frozen=True)
class WoePreprocessor(Preprocessor):
    """Encodes each of the 13 inputs as its bin's weight of evidence (WoE), for use in a scorecard."""

    kind = "weights_of_evidence"
    on_one_scale = True
    weights: EvidenceWeights

    @classmethod
    def fit(cls, train_df: DataFrame, label_col: str, num_bins: int = 10) -> Self:
        """Fit the bins and their WoE values."""
        return cls(
            EvidenceWeights.fit(
                train_df, label_col, NUMERIC_INPUTS, TEXT_INPUTS, num_bins
            )
        )

    @property
    def predictors(self) -> list[Predictor]:
        return [Predictor(name, f"{name}_woe") for name in INPUTS]

    def enrich(self, loans_df: DataFrame) -> DataFrame:
        require_columns(loans_df.columns, INPUTS, "the loan table")
        return self.weights.transform(loans_df)

    def save(self, spark: SparkSession, path: str) -> None:
        self.weights.save(f"{path}/preparation")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(EvidenceWeights.load(spark, f"{path}/preparation"))


PREPROCESSORS = {
    cls.kind: cls
    for cls in (
        AllFeaturesPreprocessor,
        StandardizingPreprocessor,
        PassthroughPreprocessor,
        WoePreprocessor,
    )
}


def _compute_robust_scales(
    loans_df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, list[float]]:
    """Return each column's median and p95 - p5 range, defaulting to 0 and 1 when undefined or degenerate."""
    quantiles = quantile_lists(loans_df, numeric_cols, 20)
    scales = {}
    for name in numeric_cols:
        p5, median, p95 = (
            quantiles[name][1::9] if name in quantiles else (0.0, 0.0, 0.0)
        )
        scales[name] = [
            median if math.isfinite(median) else 0.0,
            p95 - p5 if 0 < p95 - p5 < math.inf else 1.0,
        ]
    return scales


def _frequent_categories(
    counts_df: DataFrame, categorical_cols: Sequence[str], num_rows: int
) -> dict[str, list[str]]:
    frequent_df = counts_df.filter(f"count * {ROWS_PER_RARE_VALUE} >= {num_rows}")
    frequent_rows = storage.collect_bounded(
        frequent_df, ROWS_PER_RARE_VALUE * len(categorical_cols), "common values"
    )
    return {
        name: sorted(row.value for row in frequent_rows if row.feature == name)
        for name in categorical_cols
    }
