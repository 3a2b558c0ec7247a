"""Settings shared by all jobs, with defaults that a configuration file can override."""

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from pathlib import Path

BACKEND_KINDS = ("logistic", "boosted_trees")


@dataclass(frozen=True)
class Backend:
    """A model family and its hyperparameters. ``penalty`` applies to logistic models, the rest to trees."""

    kind: str
    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 6
    max_leaves: int | None = None
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    split_bins: int = 32
    penalty: float = 0.001

    def __post_init__(self):
        if self.kind not in BACKEND_KINDS:
            raise ValueError(
                f"unknown backend kind {self.kind!r}; choose from {', '.join(BACKEND_KINDS)}"
            )

    @property
    def depth(self) -> int:
        """Effective tree depth: the minimum that allows ``max_leaves`` leaves, capped at ``max_depth``."""
        if self.max_leaves is None:
            return self.max_depth
        return min(self.max_depth, (self.max_leaves - 1).bit_length())


DEFAULT_BACKENDS = {
    "logistic": Backend("logistic"),
    "boosted_sampled": Backend("boosted_trees", row_share=0.8, feature_share=0.8),
    "boosted_full": Backend("boosted_trees"),
    "boosted_small": Backend("boosted_trees", max_leaves=31),
}


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs.

    Attributes:
        output_dir: directory where jobs save tables, models and reports. If unset, each run uses a new
            directory under ``spark.checkpoint.dir``.
        models_dir: directory of the stored model tables, if different from the data directory.
        production_start: cutoff date; earlier rows are training data, the rest are production data.
        refusal_threshold: probability of default at or above which an application is refused.
        psi_threshold: population stability index above which drift raises an alert.
        ks_threshold: Kolmogorov-Smirnov statistic above which drift raises an alert.
        bins: number of quantile bins for drift detection and weight-of-evidence encoding.
        test_size: fraction of labelled rows held out for the test split.
        seed: random seed for all pseudo-random operations.
        backends: model backends keyed by name.
        training_backend: name of the backend used by the training job.
        max_training_rows: approximate row limit for boosted trees, which scan their data thousands of times.
            Larger datasets are randomly sampled; 0 disables the limit. Preprocessing and scoring use every row.
        files_per_batch: maximum input files per streaming micro-batch; defaults to all pending files.
    """

    output_dir: str | None = None
    models_dir: str | None = None
    production_start: date = date(2025, 1, 1)
    refusal_threshold: float = 0.20
    psi_threshold: float = 0.25
    ks_threshold: float = 0.1
    bins: int = 10
    test_size: float = 0.2
    seed: int = 42
    backends: Mapping[str, Backend] = field(default_factory=DEFAULT_BACKENDS.copy)
    training_backend: str = "boosted_sampled"
    max_training_rows: int = 5_000_000
    files_per_batch: int | None = None

    def backend(self, name: str) -> Backend:
        """Look up a backend by name."""
        if name not in self.backends:
            raise LookupError(
                f"no backend is named {name!r}; the settings have {', '.join(self.backends)}"
            )
        return self.backends[name]

    def row_limit(self, backend: Backend) -> int:
        """Return the approximate training row limit for a backend, or 0 if unlimited."""
        return self.max_training_rows if backend.kind == "boosted_trees" else 0


DEFAULTS = Settings()


def load_settings(path: str | Path) -> Settings:
    """Load settings from a TOML, JSON or YAML file, using defaults for omitted keys."""
    config = _parse_config_file(Path(path))
    if isinstance(config.get("production_start"), str):
        config["production_start"] = date.fromisoformat(config["production_start"])
    if "backends" in config:
        config["backends"] = {
            name: _build_dataclass(Backend, params, path)
            for name, params in config["backends"].items()
        }
    return _build_dataclass(Settings, config, path)


def _build_dataclass[T](cls: type[T], values: Mapping, path: str | Path) -> T:
    unknown_keys = sorted(set(values) - {setting.name for setting in fields(cls)})
    if unknown_keys:
        raise ValueError(f"unknown settings in {path}: {', '.join(unknown_keys)}")
    return cls(**values)


def _parse_config_file(path: Path) -> dict:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    if path.suffix in (".yaml", ".yml"):
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                "YAML settings need the pyyaml package; TOML and JSON do not"
            ) from error
        return yaml.safe_load(text) or {}
    return tomllib.loads(text)
