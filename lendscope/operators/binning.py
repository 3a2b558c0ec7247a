"""Quantile binning and weight of evidence (WoE) encoding, fitted on training data and applied to any DataFrame."""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    substr,
    when,
    zeroifnull,
)

from lendscope import storage
from lendscope.functions.numeric import finite_or_null
from lendscope.functions.sql import double, quoted
from lendscope.operators.distributions import exact_quantiles
from lendscope.operators.joins import look_up_text
from lendscope.operators.ordering import with_range_ids

MISSING_BIN = "missing"
# Added to both class counts of a bin, so that a single-class bin has a finite WoE.
SMOOTHING = 0.5

_BIN_NUMBER_SUFFIX = "_bin_number"


@dataclass(frozen=True)
class QuantileBins:
    """Bin edges at each feature's distinct inner quantiles. Outer bins are unbounded; bin 0 holds missing values."""

    edges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], bins: int = 10
    ) -> "QuantileBins":
        """Compute exact quantile edges; a feature with no finite values gets no edges."""
        quantiles_df = exact_quantiles(train_df, features, bins).select(
            "feature", "quantiles"
        )
        quantiles_by_feature = dict(
            storage.collect_bounded(quantiles_df, len(features), "features")
        )
        return cls(
            {
                name: sorted(set(quantiles_by_feature.get(name, [])[1:-1]))
                for name in features
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QuantileBins":
        """Load the bin edges from a JSON file."""
        return cls(storage.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the bin edges to a JSON file."""
        storage.write_json(spark, path, dict(self.edges))

    def transform(self, df: DataFrame, suffix: str = "_bin") -> DataFrame:
        """Add each feature's bin number (1 plus the number of edges at or below its value) as ``<feature><suffix>``."""
        if not self.edges:
            return df
        # Fill missing values with -inf so they land in bin 0, below an extra edge at the lowest finite value.
        filled_df = df.withColumns(
            {
                name + suffix: coalesce(finite_or_null(name), lit(-math.inf))
                for name in self.edges
            }
        )
        return with_range_ids(
            filled_df,
            {
                name + suffix: (name + suffix, [-sys.float_info.max, *edges])
                for name, edges in self.edges.items()
            },
        )


@dataclass(frozen=True)
class EvidenceWeights:
    """Weight of evidence for each feature and bin, with approval as the positive class.

    ``table`` has one row per ``feature`` and ``bin`` seen in training, with ``approved``, ``refused``,
    ``woe`` and the bin's ``information``. Bins are named 'q3' for a quantile bin, '=RENT' for a text
    value, or 'missing'. Free text has unbounded cardinality, so the table is not collected to the driver.
    """

    numeric: QuantileBins
    text: Sequence[str]
    table: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        numeric_cols: Sequence[str],
        text_cols: Sequence[str],
        bins: int = 10,
    ) -> "EvidenceWeights":
        """Fit on rows whose ``label_col`` is 1 or 0. The table is empty unless both classes are present."""
        quantile_bins = (
            QuantileBins.fit(train_df, numeric_cols, bins)
            if numeric_cols
            else QuantileBins({})
        )
        count_aggs = [
            expr("count_if(_label = 1) AS approved"),
            expr("count_if(_label = 0) AS refused"),
        ]
        labelled_df = train_df.withColumn("_label", col(label_col))
        n_approved, n_refused = labelled_df.agg(*count_aggs).first()

        bin_name_cols = {
            name: _quantile_bin_name(quantile_bins, name) for name in numeric_cols
        }
        bin_name_cols |= {name: _text_bin_name(name) for name in text_cols}
        bin_counts_df = (
            quantile_bins.transform(labelled_df, _BIN_NUMBER_SUFFIX)
            .withColumns(bin_name_cols)
            .unpivot("_label", list(bin_name_cols), "feature", "bin")
            .groupBy("feature", "bin")
            .agg(*count_aggs)
            .filter(lit(n_approved > 0 and n_refused > 0))
        )
        smoothing = double(SMOOTHING)
        woe_sql = f"ln(((approved + {smoothing}) / {n_approved}) / ((refused + {smoothing}) / {n_refused}))"
        information_sql = (
            f"(approved / {n_approved} - refused / {n_refused}) * {woe_sql}"
        )
        woe_df = bin_counts_df.selectExpr(
            "*", f"{woe_sql} AS woe", f"{information_sql} AS information"
        )
        return cls(quantile_bins, list(text_cols), storage.materialize(woe_df))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EvidenceWeights":
        """Load the WoE table, bin edges and text feature names from ``folder``."""
        features = storage.read_json(spark, f"{folder}/features.json")
        return cls(
            QuantileBins(features["edges"]),
            features["text"],
            spark.read.parquet(f"{folder}/bins"),
        )

    def save(self, folder: str) -> None:
        """Save the WoE table, bin edges and text feature names to ``folder``."""
        storage.write_table(self.table, f"{folder}/bins")
        features = {"edges": dict(self.numeric.edges), "text": list(self.text)}
        storage.write_json(self.table.sparkSession, f"{folder}/features.json", features)

    def information_values(self) -> DataFrame:
        """Return each feature's ``n_bins``, ``information_value`` and rank by that value as ``position``."""
        totals_df = self.table.groupBy("feature").agg(
            expr("count(*) AS n_bins"),
            # A decimal sum does not depend on the order of the bins, so equal features tie exactly.
            expr(
                "double(sum(CAST(information AS DECIMAL(38, 30)))) AS information_value"
            ),
        )
        # An unpartitioned window is safe here: there is only one row per feature.
        rank_window = Window.orderBy(desc("information_value"), "feature")
        return totals_df.withColumn("position", row_number().over(rank_window))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_woe`` for every feature; bins not seen in training get a WoE of 0."""
        text_value = when(col("bin") != MISSING_BIN, substr("bin", lit(2)))
        lookup_df = self.table.filter(col("feature").isin(list(self.text))).withColumn(
            "value", text_value
        )
        encoded_df = self.numeric.transform(
            look_up_text(df, lookup_df, self.text, "woe"), _BIN_NUMBER_SUFFIX
        )
        woe_cols = self._numeric_weights() | {
            f"{name}_woe": zeroifnull(f"{name}_woe") for name in self.text
        }
        return encoded_df.withColumns(woe_cols).drop(
            *(name + _BIN_NUMBER_SUFFIX for name in self.numeric.edges)
        )

    def _numeric_weights(self) -> dict[str, Column]:
        """Build each numeric feature's WoE column from a small array literal indexed by bin number."""
        bin_names = {
            feature: _quantile_bin_names(edges)
            for feature, edges in self.numeric.edges.items()
        }
        woe_df = self.table.filter(col("feature").isin(list(bin_names))).select(
            "feature", "bin", "woe"
        )
        max_rows = sum(map(len, bin_names.values()))
        woe_by_bin = {
            (row.feature, row.bin): row.woe
            for row in storage.collect_bounded(woe_df, max_rows, "bins")
        }
        woe_cols = {}
        for feature, bins in bin_names.items():
            weights_sql = ", ".join(
                double(woe_by_bin.get((feature, name), 0.0)) for name in bins
            )
            woe_cols[f"{feature}_woe"] = expr(f"array({weights_sql})")[
                col(feature + _BIN_NUMBER_SUFFIX)
            ]
        return woe_cols


def _quantile_bin_names(edges: Sequence[float]) -> list[str]:
    return [MISSING_BIN, *(f"q{bin_number}" for bin_number in range(1, len(edges) + 2))]


def _quantile_bin_name(bins: QuantileBins, feature: str) -> Column:
    names_sql = ", ".join(
        f"'{name}'" for name in _quantile_bin_names(bins.edges[feature])
    )
    return expr(f"array({names_sql})")[col(feature + _BIN_NUMBER_SUFFIX)]


def _text_bin_name(feature: str) -> Column:
    return expr(f"coalesce('=' || {quoted(feature)}, '{MISSING_BIN}')")
