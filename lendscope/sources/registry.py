"""Model registry that tracks model versions and stages, champion history, and evaluation metrics."""

from collections.abc import Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendscope import storage
from lendscope.models import MAX_MODELS
from lendscope.schema import TABLE_TYPES, to_ddl
from lendscope.sources.batch_table import BatchTable

CHAMPION = "champion"
CHALLENGER = "challenger"
CANDIDATE = "candidate"
ARCHIVED = "archived"

_VERSION_TYPES = TABLE_TYPES["model_versions"]
_PROMOTION_TYPES = {
    "auc": "double",
    "old_champion_id": "bigint",
    "old_champion_auc": "double",
}


class Lineup(NamedTuple):
    """IDs of the champion model, if any, and its challengers."""

    champion: int | None
    challengers: list[int]


def get_lineup(versions: DataFrame) -> Lineup:
    """Return the champion and challengers from a versions table. If there are several champions, use the latest."""
    active_versions = versions.filter(col("stage").isin(CHAMPION, CHALLENGER)).select(
        "model_id", "stage"
    )
    stages = dict(storage.collect_bounded(active_versions, MAX_MODELS, "models"))
    champion = max(
        (model_id for model_id, stage in stages.items() if stage == CHAMPION),
        default=None,
    )
    return Lineup(
        champion,
        sorted(model_id for model_id, stage in stages.items() if stage == CHALLENGER),
    )


class ModelRegistry:
    """Directory-backed model registry. Each update to the versions is committed atomically as one batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._changes = BatchTable(
            spark, f"{folder}/versions", to_ddl({**_VERSION_TYPES, **_PROMOTION_TYPES})
        )

    def versions(self) -> DataFrame:
        """Return all model versions with their current stage."""
        return self._changes.current(["model_id"]).select(*_VERSION_TYPES)

    def switches(self) -> DataFrame:
        """Return the promotion history, with the ID and AUC of the old and new champion."""
        return (
            self._changes.log()
            .filter("auc IS NOT NULL")
            .selectExpr(
                "old_champion_id",
                "old_champion_auc",
                "model_id AS new_champion_id",
                "auc AS new_champion_auc",
            )
        )

    def stages_since(
        self, previous_versions: DataFrame, auc: Mapping[int, float]
    ) -> DataFrame:
        """Return ``old_stage``, ``new_stage`` and ``auc`` (if available) for each model in ``previous_versions``."""
        auc_df = storage.create_local_df(
            self.spark, auc.items(), "model_id bigint, auc double"
        )
        return (
            previous_versions.selectExpr("model_id", "stage AS old_stage")
            .join(
                self.versions().selectExpr("model_id", "stage AS new_stage"), "model_id"
            )
            .join(auc_df, "model_id", "left")
        )

    def adopt(self, versions: DataFrame) -> None:
        """Import versions from another registry, skipping IDs that are already registered."""
        existing = self._by_id(self.versions())
        self._commit(
            [
                version
                for model_id, version in self._by_id(versions).items()
                if model_id not in existing
            ]
        )

    def next_model_id(self) -> int:
        """Return the ID that will be assigned to the next registered version."""
        return max(self._by_id(self.versions()), default=0) + 1

    def model_path(self, model_id: int) -> str:
        """Return the directory for a version's model artifacts and training metadata."""
        return f"{self.folder}/models/{model_id}"

    def register(
        self, model, name: str, backend: str, stage: str, metadata: dict
    ) -> int:
        """Save a model and its training ``metadata``, then register it as a new version.

        ``model`` can be any object with a ``save(spark, folder)`` method.
        """
        model_id = self.next_model_id()
        model.save(self.spark, self.model_path(model_id))
        storage.write_json(
            self.spark, f"{self.model_path(model_id)}/training.json", metadata
        )
        now = datetime.now(UTC).replace(tzinfo=None)
        version = {
            "model_id": model_id,
            "model_name": name,
            "backend": backend,
            "stage": stage,
            "registered_ts": now,
        }
        self._commit([version])
        return model_id

    def find(self, name: str) -> int | None:
        """Return the ID of the latest version with the given name, or None if there is no match."""
        versions = self._by_id(self.versions())
        return max(
            (
                model_id
                for model_id, version in versions.items()
                if version["model_name"] == name
            ),
            default=None,
        )

    def training_record(self, model_id: int) -> dict:
        """Load the parameters, metrics and feature importances registered with a version."""
        return storage.read_json(
            self.spark, f"{self.model_path(model_id)}/training.json"
        )

    def crown(self, new_champion_id: int, auc: Mapping[int, float]) -> None:
        """Promote a model to sole champion. If the champion changes, record the promotion in the same batch."""
        versions = self._by_id(self.versions())
        champion_ids = [
            model_id
            for model_id, version in versions.items()
            if version["stage"] == CHAMPION
        ]
        changes = [
            {**versions[model_id], "stage": ARCHIVED}
            for model_id in champion_ids
            if model_id != new_champion_id
        ]
        old_champion_id = max(champion_ids, default=None)
        if old_champion_id != new_champion_id:
            promotion = {
                "auc": auc[new_champion_id],
                "old_champion_id": old_champion_id,
                "old_champion_auc": auc.get(old_champion_id),
            }
            changes.append(
                {**versions[new_champion_id], "stage": CHAMPION, **promotion}
            )
        self._commit(changes)

    def record_evaluation(self, metrics: DataFrame) -> None:
        """Write one row of metrics per ``model_id``, overwriting only the partitions for those models."""
        writer = metrics.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("model_id").parquet(f"{self.folder}/evaluations")

    def evaluations(self) -> DataFrame:
        """Return the latest metrics for each evaluated model."""
        metrics = self.spark.read.parquet(f"{self.folder}/evaluations")
        return metrics.withColumn("model_id", col("model_id").cast("bigint"))

    def _by_id(self, versions: DataFrame) -> dict[int, dict]:
        return {
            row.model_id: row.asDict()
            for row in storage.collect_bounded(versions, MAX_MODELS, "models")
        }

    def _commit(self, versions: list[dict]) -> None:
        if versions:
            schema = self._changes.schema
            rows = [
                [version.get(name) for name in schema.names] for version in versions
            ]
            self._changes.append(
                storage.create_local_df(self.spark, rows, schema).coalesce(1)
            )
