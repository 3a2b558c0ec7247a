"""Binary classifiers: logistic regression using Newton's method, and gradient-boosted trees as Spark ML ensembles.

Both train on a DataFrame with a ``label`` of 0 or 1, a ``weight`` and a ``features`` array of finite doubles.
"""

import json
import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from lendscope import storage
from lendscope.functions.blocks import to_feature_matrix, rebatch, sum_over_blocks
from lendscope.functions.codegen import split_codegen_methods
from lendscope.functions.numeric import sigmoid
from lendscope.functions.sql import balanced_sum, double
from lendscope.models import Fork, Leaf, StoredModel, Term
from lendscope.operators.boosting import Tree, grow_trees
from lendscope.settings import Backend

# Newton's method converges quadratically, so the remaining error is roughly the square of this tolerance.
NEWTON_STEP_TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 25
DESIGN_BLOCK_ROWS = 2_048

# Spark ML runs one job per tree level. Ensembles with more total levels than this are trained several trees at a time,
# unless the histograms at that tree depth would exceed the per-task cell limit.
MAX_SINGLE_LEVELS = 100
MAX_HISTOGRAM_CELLS = 2_000_000

_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model: an intercept, one weight per predictor and a convergence flag.

    ``means`` holds the training means of the predictors. They are used only to explain predictions, not to score.
    """

    intercept: float
    weights: Sequence[float]
    converged: bool
    means: Sequence[float] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, num_features: int, l2_penalty: float, *, standardize: bool
    ) -> Self:
        """Minimise the mean log loss plus ``l2_penalty`` times the squared weights, typically in about seven passes.

        With ``standardize``, the penalty applies to the weights of the standardised predictors. Any step that
        increases the loss is halved. The input is read once into blocks that stay cached for the duration of the fit.
        """
        blocks = _design_blocks(df, num_features).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return cls._by_newton(blocks, num_features, l2_penalty, standardize)
        finally:
            blocks.unpersist()

    @classmethod
    def _by_newton(
        cls, blocks: RDD, num_features: int, l2_penalty: float, standardize: bool
    ) -> Self:
        coefficients = np.zeros(num_features + 1)
        step = np.zeros(num_features + 1)
        ridge = None
        best_loss = math.inf
        converged = False
        for _ in range(MAX_NEWTON_STEPS):
            loss, gradient, hessian = _compute_loss_and_derivatives(
                blocks, coefficients
            )
            if ridge is None:
                means = _means(hessian).tolist()
                ridge = np.diag(
                    [
                        *(
                            2
                            * l2_penalty
                            * (
                                _variances(hessian)
                                if standardize
                                else np.ones(num_features)
                            )
                        ),
                        0.0,
                    ]
                )
            loss += coefficients @ ridge @ coefficients / 2
            if loss > best_loss + 1e-12:
                step /= 2
                coefficients += step
                continue
            best_loss = loss
            step = np.linalg.lstsq(
                hessian + ridge, gradient + ridge @ coefficients, rcond=None
            )[0]
            coefficients -= step
            if converged := bool(np.abs(step).max() <= NEWTON_STEP_TOLERANCE):
                break
        *weights, intercept = coefficients.tolist()
        return cls(intercept, weights, converged, means)

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted probability of class 1."""
        terms = [
            f"features[{index}] * {double(weight)}"
            for index, weight in enumerate(self.weights)
        ]
        return df.withColumn(
            "probability",
            split_codegen_methods(sigmoid(expr(balanced_sum(terms)) + self.intercept)),
        )

    def as_stored(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> StoredModel:
        """Convert to a ``StoredModel`` with the same margin, with each term centred on its training mean."""
        terms = tuple(
            map(
                Term,
                feature_names,
                self.means or [0.0] * len(feature_names),
                self.weights,
            )
        )
        return StoredModel(
            0,
            self.intercept + math.fsum(term.center * term.weight for term in terms),
            terms,
            {},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, f"{path}/coefficients.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**storage.read_json(spark, f"{path}/coefficients.json"))


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees trained with logistic loss."""

    ensemble: GBTClassificationModel

    @classmethod
    def fit(cls, df: DataFrame, num_features: int, backend: Backend, seed: int) -> Self:
        """Train trees level by level from distributed histograms, using the backend's hyperparameters.

        Trees with more than ``max_leaves`` leaves are then pruned bottom-up, lowest-gain split first.
        """
        histogram_cells = 2**backend.depth * num_features * backend.split_bins
        use_batched_training = (
            backend.trees * backend.depth > MAX_SINGLE_LEVELS
            and histogram_cells <= MAX_HISTOGRAM_CELLS
        )
        estimator = GBTClassifier(
            weightCol="weight",
            maxIter=backend.trees,
            maxDepth=backend.depth,
            stepSize=backend.learning_rate,
            subsamplingRate=backend.row_share,
            featureSubsetStrategy=repr(float(backend.feature_share)),
            minInstancesPerNode=backend.min_leaf_rows,
            maxBins=backend.split_bins,
            seed=seed,
        )
        if use_batched_training:
            model = cls(
                _to_gbt_model(
                    df.sparkSession,
                    estimator,
                    *grow_trees(df, num_features, backend, seed),
                )
            )
        else:
            model = cls(estimator.fit(_with_vectors(df, num_features)))
        return (
            model._pruned(df.sparkSession, backend.max_leaves)
            if backend.max_leaves
            else model
        )

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted probability of class 1."""
        probability_only_params = {
            self.ensemble.rawPredictionCol: "",
            self.ensemble.predictionCol: "",
        }
        scored_df = self.ensemble.transform(
            _with_vectors(df, self.ensemble.numFeatures), probability_only_params
        )
        return scored_df.withColumn("probability", vector_to_array("probability")[1])

    def importances(self) -> list[float]:
        """Return feature importances as each predictor's share of the impurity gain."""
        return self.ensemble.featureImportances.toArray().tolist()

    def as_stored(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> StoredModel:
        """Convert to a ``StoredModel`` with the same margin."""
        return StoredModel(0, 0.0, (), self.plain_trees(spark, feature_names))

    def plain_trees(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> dict[int, Fork | Leaf]:
        """Convert the ensemble to ``StoredModel`` trees with the same margin, numbered from 1.

        The predictors must be the untransformed ``feature_names`` columns, with missing values below all others.
        """
        nodes_by_tree = self._by_tree(self._saved_nodes(spark))
        tree_weights = self.ensemble.treeWeights

        def build_subtree(tree_id: int, node_id: int) -> Fork | Leaf:
            node = nodes_by_tree[tree_id][node_id]
            if node.leftChild < 0:
                # Spark ML tree outputs sum to half the log-odds.
                return Leaf(2 * tree_weights[tree_id] * node.prediction, node.rawCount)
            # Values equal to the threshold go left in Spark ML but right in a Fork, so use the next larger double.
            threshold = math.nextafter(
                node.split.leftCategoriesOrThreshold[0], math.inf
            )
            left = build_subtree(tree_id, node.leftChild)
            right = build_subtree(tree_id, node.rightChild)
            return Fork(
                feature_names[node.split.featureIndex],
                threshold,
                True,
                left,
                right,
                node.rawCount,
            )

        return {
            tree_id + 1: build_subtree(tree_id, 0)
            for tree_id in range(len(tree_weights))
        }

    def save(self, spark: SparkSession, path: str) -> None:
        self.ensemble.write().overwrite().save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(GBTClassificationModel.load(f"{path}/trees"))

    def _saved_nodes(self, spark: SparkSession) -> DataFrame:
        """Return the tree nodes as a DataFrame. Gains and row counts are only exposed in the saved model."""
        with storage.scratch_folder(spark) as scratch_dir:
            self.ensemble.save(scratch_dir)
        return spark.read.parquet(f"{scratch_dir}/data")

    def _by_tree(self, nodes_df: DataFrame) -> dict[int, dict[int, Row]]:
        nodes_by_tree = defaultdict(dict)
        for row in storage.collect_bounded(
            nodes_df, self.ensemble.totalNumNodes, "nodes"
        ):
            nodes_by_tree[row.treeID][row.nodeData.id] = row.nodeData
        return nodes_by_tree

    def _pruned(self, spark: SparkSession, max_leaves: int) -> Self:
        nodes_df = self._saved_nodes(spark)
        pruned_keys = []
        for tree_id, nodes in self._by_tree(nodes_df).items():
            splits = {
                node_id: node for node_id, node in nodes.items() if node.leftChild >= 0
            }
            while len(splits) >= max_leaves:
                prunable = [
                    node
                    for node in splits.values()
                    if splits.keys().isdisjoint((node.leftChild, node.rightChild))
                ]
                min_gain_split = min(
                    prunable, key=lambda node: (node.gain * node.rawCount, node.id)
                )
                pruned_keys.append(f"{tree_id} {splits.pop(min_gain_split.id).id}")
        node = col("nodeData")
        leaf_node = node.withField("leftChild", lit(-1)).withField(
            "rightChild", lit(-1)
        )
        updated_node = when(
            concat_ws(" ", "treeID", node["id"]).isin(pruned_keys), leaf_node
        ).otherwise(node)
        with storage.scratch_folder(spark) as scratch_dir:
            self.save(spark, scratch_dir)
            storage.write_table(
                nodes_df.withColumn("nodeData", updated_node),
                f"{scratch_dir}/trees/data",
            )
        return self.load(spark, scratch_dir)


def _to_gbt_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Convert trees to a Spark ML model with the estimator's params. The model can only be built by loading files."""

    def build_metadata(class_name: str, params: dict, **extra) -> dict:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": estimator.uid,
            "sparkVersion": spark.version,
        }
        return {
            **header,
            "timestamp": 0,
            "paramMap": params,
            "defaultParamMap": {},
            **extra,
        }

    def serialize_node(tree: Tree, node_id: int) -> tuple:
        # Node impurity is not computed; neither predictions nor feature importances use it.
        value = tree.values[node_id]
        weight = tree.weights[node_id]
        common_fields = (
            node_id,
            value,
            0.0,
            [weight, weight * value, weight * value**2],
            tree.rows[node_id],
        )
        if node_id not in tree.forks:
            return *common_fields, -1.0, -1, -1, (-1, [], -1)
        feature, bin_index, left_id = tree.forks[node_id]
        return (
            *common_fields,
            tree.gains[node_id],
            left_id,
            left_id + 1,
            (feature, [thresholds[feature][bin_index]], -1),
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    tree_metadata = json.dumps(
        build_metadata("regression.DecisionTreeRegressionModel", {})
    )
    tree_rows = [(i, tree_metadata, tree.rate) for i, tree in enumerate(trees)]
    node_rows = [
        (i, serialize_node(tree, node_id))
        for i, tree in enumerate(trees)
        for node_id in range(len(tree.rows))
    ]
    tables = {
        "treesMetadata": (tree_rows, "treeID int, metadata string, weights double"),
        "data": (node_rows, _SAVED_NODE_SCHEMA),
    }
    with storage.scratch_folder(spark) as scratch_dir:
        storage.write_json(
            spark, f"{scratch_dir}/metadata/part-00000", model_metadata, indent=None
        )
        for name, (records, schema) in tables.items():
            storage.create_local_df(spark, records, schema).coalesce(1).write.parquet(
                f"{scratch_dir}/{name}"
            )
    return GBTClassificationModel.load(scratch_dir)


def _compute_loss_and_derivatives(
    blocks: RDD, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, gradient and Hessian (intercept last) from per-task partial sums."""

    def compute_block_sums(block: tuple) -> tuple:
        feature_order, numeric_features, binary_features, label, weight = block
        x = np.concatenate([numeric_features, binary_features])
        inverse_order = feature_order.argsort()
        margin = coefficients[feature_order] @ x
        loss_if_negative = np.logaddexp(0, margin)
        p = np.exp(margin - loss_if_negative)
        loss = weight @ (loss_if_negative - label * margin)
        gradient = x @ (weight * (p - label))
        x *= np.sqrt(weight * p * (1 - p))
        return (
            weight.sum(),
            loss,
            gradient[inverse_order],
            (x @ x.T)[np.ix_(inverse_order, inverse_order)],
        )

    total_weight, *weighted_sums = sum_over_blocks(blocks, compute_block_sums)
    return tuple(weighted_sum / total_weight for weighted_sum in weighted_sums)


def _design_blocks(df: DataFrame, num_features: int) -> RDD:
    """Build design matrix blocks with an intercept, labels and weights. Binary features are stored last, as bytes."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, DESIGN_BLOCK_ROWS):
            x = np.vstack(
                [to_feature_matrix(table, num_features).T, np.ones(table.num_rows)]
            )
            is_binary = ((x == 0) | (x == 1)).all(axis=1)
            predictors = (
                is_binary.argsort(stable=True),
                x[~is_binary],
                x[is_binary].astype(np.uint8),
            )
            block = *predictors, table["label"].to_numpy(), table["weight"].to_numpy()
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _means(hessian: np.ndarray) -> np.ndarray:
    """Recover the predictor means from the Hessian at zero, whose intercept row holds the means divided by 4."""
    return 4 * hessian[-1, :-1]


def _variances(hessian: np.ndarray) -> np.ndarray:
    """Recover the predictor variances from the Hessian at zero (second moments / 4). Constant predictors get 1."""
    variances = 4 * hessian.diagonal()[:-1] - _means(hessian) ** 2
    return np.where(variances > 1e-10, variances, 1.0)


def _with_vectors(df: DataFrame, num_features: int) -> DataFrame:
    """Convert ``features`` to vectors, with size metadata so that Spark ML does not run a job to infer it."""
    vectorized_df = df.withColumn("features", array_to_vector(col("features")))
    return vectorized_df.withMetadata(
        "features", {"ml_attr": {"num_attrs": num_features}}
    )
