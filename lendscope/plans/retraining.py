"""Model monitoring loop that evaluates each production quarter and retrains on population drift."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lendscope import storage
from lendscope.concurrency import run_concurrently
from lendscope.functions.periods import (
    MAX_MONTHS,
    is_before,
    shift_months,
    is_on_or_after,
    start_of,
)
from lendscope.operators import baselines
from lendscope.operators.preparation import AllFeaturesPreprocessor
from lendscope.operators.training import (
    Classifier,
    TrainingSet,
    class_sizes,
    held_out_metrics,
)
from lendscope.plans import inputs
from lendscope.schema import NUMERIC_INPUTS, TARGET
from lendscope.settings import DEFAULTS, Backend, Settings
from lendscope.sources.batch_table import BatchTable
from lendscope.sources.registry import CANDIDATE, ModelRegistry
from lendscope.sources.workspace import Workspace

WINDOW_MONTHS = 12

_JOURNAL_SCHEMA = "quarter_start date, window_start date, max_psi double, retrained boolean, n_labelled bigint, auc double"


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    backend: str | None = None,
) -> DataFrame:
    """Evaluate production quarters in order, retraining on the trailing twelve months when drift is detected.

    Each quarter's result is checkpointed before the next starts, so a rerun with the same output directory
    resumes at the first unprocessed quarter. The last checkpointed quarter is re-evaluated if its row
    count has changed. Uses logistic regression unless ``backend`` names a backend in ``settings``.
    """
    loans = inputs.load_applications(spark, data_dir)
    workspace = Workspace(spark, settings.output_dir)
    backend_config = settings.backend(backend) if backend else Backend("logistic")
    model_cache = _WindowModelCache(
        loans, workspace.registry(), backend_config, settings
    )
    journal = BatchTable(
        spark, workspace.path("retraining"), f"{_JOURNAL_SCHEMA}, n_rows bigint"
    )

    quarter_counts = _count_by_quarter(loans, settings.production_start)
    window_start, resume_at = (
        shift_months(settings.production_start, -WINDOW_MONTHS),
        date.min,
    )
    if last_entry := journal.snapshot().first():
        is_complete = (
            last_entry.n_rows == quarter_counts.get(last_entry.quarter_start, (0, 0))[0]
        )
        resume_at = shift_months(last_entry.quarter_start, 3 if is_complete else 0)
        window_start = (
            _training_window_start(last_entry.quarter_start)
            if is_complete and last_entry.retrained
            else last_entry.window_start
        )

    for quarter in sorted(
        quarter for quarter in quarter_counts if quarter >= resume_at
    ):
        n_rows, n_labelled = quarter_counts[quarter]
        max_psi, retrained, auc = model_cache.review(quarter, window_start)
        entry = (quarter, window_start, max_psi, retrained, n_labelled, auc, n_rows)
        journal.write(
            quarter.toordinal(), storage.create_local_df(spark, [entry], journal.schema)
        )
        if retrained:
            window_start = _training_window_start(quarter)
    return journal.log().drop("n_rows")


@dataclass(frozen=True)
class _Version:
    """Drift baseline and model for a training window. ``model`` is None unless the window has both classes."""

    baseline: DataFrame
    model: Classifier | None

    def largest_psi(self, loans: DataFrame) -> float | None:
        return (
            baselines.psi_against_baseline(loans, self.baseline, NUMERIC_INPUTS)
            .agg(F.max("psi"))
            .first()[0]
        )

    def auc(self, loans: DataFrame) -> float | None:
        return (
            self.model
            and held_out_metrics(self.model.predict(loans, [TARGET]), TARGET)["auc"]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        storage.write_table(self.baseline, f"{folder}/drift_baseline")
        self.model.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "_Version":
        return cls(
            spark.read.parquet(f"{folder}/drift_baseline"),
            Classifier.load(spark, folder),
        )


class _WindowModelCache:
    """Cache of model versions by training window. A miss loads from the registry, or trains if not registered."""

    def __init__(
        self,
        loans: DataFrame,
        registry: ModelRegistry,
        backend: Backend,
        settings: Settings,
    ):
        self.loans = loans
        self.registry = registry
        self.backend = backend
        self.settings = settings
        self._known: dict[date, _Version] = {}

    def review(
        self, quarter: date, start: date
    ) -> tuple[float | None, bool, float | None]:
        """Evaluate a quarter against the training window beginning at ``start``, and retrain on drift.

        Returns ``(max_psi, retrained, auc)``.
        """
        version = self._starting(start)
        loans = _filter_month_range(self.loans, quarter, 3).filter(
            is_on_or_after("application_ts", self.settings.production_start)
        )

        def retrain_if_drifted() -> tuple[float | None, bool]:
            psi = version.largest_psi(loans)
            drifted = psi is not None and psi > self.settings.psi_threshold
            if drifted:
                self._starting(_training_window_start(quarter))
            return psi, drifted

        (psi, retrained), auc = run_concurrently(
            loans.sparkSession, retrain_if_drifted, lambda: version.auc(loans)
        )
        return psi, retrained, auc

    def _starting(self, start: date) -> _Version:
        if start not in self._known:
            name = f"approval_from_{start}"
            model_id = self.registry.find(name)
            if model_id is None:
                self._known[start] = self._train(start, name)
            else:
                self._known[start] = _Version.load(
                    self.registry.spark, self.registry.model_path(model_id)
                )
        return self._known[start]

    def _train(self, start: date, name: str) -> _Version:
        window_df = storage.materialize(
            _filter_month_range(self.loans, start, WINDOW_MONTHS)
        )

        def fit_baseline() -> DataFrame:
            return storage.materialize(
                baselines.fit_baseline(window_df, NUMERIC_INPUTS, self.settings.bins)
            )

        def fit_model() -> Classifier | None:
            labelled_df = inputs.labelled(window_df)
            class_counts = class_sizes(labelled_df, TARGET)
            if not all(class_counts):
                return None
            preprocessor = AllFeaturesPreprocessor.fit(labelled_df).suited_to(
                self.backend
            )
            max_rows = self.settings.row_limit(self.backend)
            fixed_order = self.backend.kind != "logistic"
            training_set = TrainingSet.build(
                labelled_df,
                TARGET,
                preprocessor,
                max_rows=max_rows,
                sizes=class_counts,
                fixed_order=fixed_order,
            )
            return Classifier.fit(training_set, self.backend, self.settings.seed)

        version = _Version(
            *run_concurrently(window_df.sparkSession, fit_baseline, fit_model)
        )
        if version.model:
            metadata = {"parameters": asdict(self.backend), "window_start": start}
            self.registry.register(
                version, name, self.backend.kind, CANDIDATE, metadata
            )
        return version


def _count_by_quarter(loans: DataFrame, start: date) -> dict[date, tuple[int, int]]:
    """Return the total and labelled application counts per production quarter."""
    by_quarter = loans.filter(is_on_or_after("application_ts", start)).groupBy(
        start_of("quarter", "application_ts")
    )
    counts_df = by_quarter.agg(count("*"), count_if(col(TARGET).isin(0, 1)))
    return {
        quarter: (n_rows, n_labelled)
        for quarter, n_rows, n_labelled in storage.collect_bounded(
            counts_df, MAX_MONTHS, "quarters"
        )
    }


def _training_window_start(quarter: date) -> date:
    return shift_months(quarter, 3 - WINDOW_MONTHS)


def _filter_month_range(loans: DataFrame, start: date, months: int) -> DataFrame:
    return loans.filter(
        is_on_or_after("application_ts", start)
        & is_before("application_ts", shift_months(start, months))
    )
