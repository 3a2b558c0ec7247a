"""Jobs that train models, evaluate them on held-out data, and register them."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, expr, lit

from lendscope import storage
from lendscope.concurrency import map_concurrently
from lendscope.functions.sql import array_of, double
from lendscope.models import StoredModel
from lendscope.operators import scoring
from lendscope.operators.contests import select_champion
from lendscope.operators.preparation import (
    AllFeaturesPreprocessor,
    PassthroughPreprocessor,
    StandardizingPreprocessor,
    WoePreprocessor,
)
from lendscope.operators.scores import latest_scores
from lendscope.operators.training import (
    Classifier,
    TrainingSet,
    class_sizes,
    held_out_metrics,
)
from lendscope.plans import inputs
from lendscope.plans.scoring import DEFAULT_GRIDS
from lendscope.schema import INPUTS, KEY, NUMERIC_INPUTS, TARGET, require_columns
from lendscope.settings import DEFAULTS, Backend, Settings
from lendscope.sources.loan_files import read_loans
from lendscope.sources.registry import CANDIDATE, CHALLENGER, get_lineup
from lendscope.sources.stored_models import (
    add_stored_model,
    load_stored_model,
    next_model_id,
)
from lendscope.sources.tables import read_table
from lendscope.sources.workspace import Workspace

LOGISTIC_PREDICTORS = (
    "person_age",
    "log_income",
    "loan_int_rate",
    "loan_percent_income",
    "credit_score",
    "exp_to_age",
    "loan_intent_risk",
    "has_default_before",
    "home_risk",
    "edu_level",
)
STORED_MODEL_FEATURES = (
    "credit_score",
    "loan_int_rate",
    "person_age",
    "dti",
    "log_income",
    "has_default_before",
    "home_risk",
    "loan_intent_risk",
)


def train_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train an approval model on the training split of the labelled applications and register it.

    Uses ``settings.training_backend``. Returns every labelled application with its split and approval
    probability. Parameters, test metrics and feature importances are saved to the registry.
    """
    split = inputs.approval_split(inputs.load_applications(spark, data_dir), settings)
    backend = settings.backend(settings.training_backend)
    preprocessor = AllFeaturesPreprocessor.fit(split.train).suited_to(backend)
    training_set = TrainingSet.build(
        split.train, TARGET, preprocessor, max_rows=settings.row_limit(backend)
    )
    model = Classifier.fit(training_set, backend, settings.seed)
    scored_df = _compute_predictions(model, split.rows, [KEY, TARGET, "split"])
    metrics = held_out_metrics(scored_df.filter("split = 'test'"), TARGET)
    _register_model(spark, settings, "train_model", "approval", model, metrics=metrics)
    return scored_df.withColumn("predicted", expr("int(probability >= 0.5D)"))


def train_logistic_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    predictors: Sequence[str] = LOGISTIC_PREDICTORS,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit a regularised logistic approval model to convergence and score the production applications.

    If either class is absent from the training period, no model is trained and the result is empty.
    """
    train_df, production_df = inputs.split_by_period(
        inputs.load_applications(spark, data_dir), settings
    )
    labelled_df = inputs.labelled(train_df)
    class_counts = class_sizes(labelled_df, TARGET)
    if not all(class_counts):
        return storage.create_local_df(spark, [], f"{KEY} bigint, probability double")
    training_set = TrainingSet.build(
        labelled_df,
        TARGET,
        StandardizingPreprocessor.fit(labelled_df, predictors),
        sizes=class_counts,
    )
    model = Classifier.fit(training_set, Backend("logistic", penalty=penalty))
    _register_model(
        spark,
        settings,
        "train_logistic_model",
        "approval_logistic",
        model,
        converged=model.model.converged,
    )
    return model.predict(production_df, [KEY])


def train_woe_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a logistic scorecard on weight-of-evidence (WoE) features and score the production applications."""
    train_df, production_df = inputs.split_by_period(
        inputs.load_applications(spark, data_dir), settings
    )
    labelled_df = inputs.labelled(train_df)
    training_set = TrainingSet.build(
        labelled_df, TARGET, WoePreprocessor.fit(labelled_df, TARGET, settings.bins)
    )
    model = Classifier.fit(training_set, Backend("logistic"))
    scored_df = _compute_predictions(model, production_df, [KEY, TARGET])
    metrics = held_out_metrics(scored_df, TARGET)
    _register_model(
        spark,
        settings,
        "train_woe_scorecard",
        "approval_scorecard",
        model,
        metrics=metrics,
    )
    return scored_df


def train_default_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    penalty: float = 0.025,
) -> DataFrame:
    """Train a default risk model with balanced class weights and score the production applications.

    Defaults are rare, so the model is a strongly regularised logistic regression. The risk score ranks
    applications, but class weighting means it is not a calibrated probability of default.
    """
    outcomes_df = inputs.outcomes(spark, data_dir).selectExpr(KEY, "label AS defaulted")
    train_df, production_df = inputs.split_by_period(
        inputs.load_applications(spark, data_dir).drop(TARGET), settings
    )
    labelled_df = storage.materialize(train_df.join(outcomes_df, KEY))
    training_set = TrainingSet.build(
        labelled_df,
        "defaulted",
        AllFeaturesPreprocessor.fit(labelled_df),
        balance_classes=True,
    )
    model = Classifier.fit(training_set, Backend("logistic", penalty=penalty))
    scored_df = storage.materialize(
        model.predict(production_df, [KEY]).join(outcomes_df, KEY, "left")
    )
    metrics = held_out_metrics(scored_df, "defaulted")
    _register_model(
        spark, settings, "train_default_model", "default_risk", model, metrics=metrics
    )
    return scored_df.selectExpr(
        KEY, "defaulted", "probability AS risk", "int(probability >= 0.5D) AS predicted"
    )


def train_stored_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    features: Sequence[str] = STORED_MODEL_FEATURES,
    trees: int = 30,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> DataFrame:
    """Train a small boosted-tree default risk model and persist it as table rows for the scoring jobs.

    The model is added to the tables under ``stored_models`` in the output directory. Point ``settings.models_dir``
    there to score applications and requests and to explain predictions, as with any other stored model.
    Returns the production applications scored by the stored representation of the model.
    """
    require_columns(
        scoring.MODEL_FEATURES, features, "the feature set for stored models"
    )
    outcomes_df = inputs.outcomes(spark, data_dir).selectExpr(KEY, "label AS defaulted")
    train_df, production_df = inputs.split_by_period(
        inputs.load_applications(spark, data_dir), settings
    )
    labelled_df = train_df.join(outcomes_df, KEY)
    training_set = TrainingSet.build(
        labelled_df,
        "defaulted",
        PassthroughPreprocessor(features),
        max_rows=settings.max_training_rows,
    )
    backend = Backend(
        "boosted_trees", trees, learning_rate, depth, min_leaf_rows=100, split_bins=128
    )
    fitted_model = Classifier.fit(training_set, backend, settings.seed).model

    workspace = Workspace(spark, settings.output_dir)
    models_dir = workspace.path("stored_models")
    model = StoredModel(
        next_model_id(spark, data_dir, models_dir),
        0.0,
        (),
        fitted_model.plain_trees(spark, features),
    )
    add_stored_model(spark, models_dir, model, "default_risk_trees")

    predictions_df = scoring.score(
        scoring.model_inputs(production_df, [model], [KEY]), [model], [KEY]
    )
    scored_df = storage.materialize(
        predictions_df.join(outcomes_df, KEY, "left").select(
            "model_id", KEY, "defaulted", "probability"
        )
    )
    workspace.report(
        "train_stored_model",
        model_id=model.model_id,
        metrics=held_out_metrics(scored_df, "defaulted"),
    )
    return scored_df


def challenge_champion(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    trees: int = 30,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> DataFrame:
    """Train and store a challenger, score production data with it, and promote it if it outperforms the champion.

    Both models predict default and are compared by AUC on the production loans with known outcomes that both have
    scored. The champion comes from the working registry, which ``switch_champion`` also updates, and is retained on a
    tie. Challenger scores are written to ``processed/challenger_scores``. Returns both models with their stages.
    """
    workspace = Workspace(spark, settings.output_dir)
    challenger_settings = replace(
        settings, output_dir=workspace.root, models_dir=workspace.path("stored_models")
    )
    train_stored_model(
        spark,
        data_dir,
        challenger_settings,
        trees=trees,
        depth=depth,
        learning_rate=learning_rate,
    )
    registry = workspace.working_registry()
    trained_versions_df = read_table(
        spark, challenger_settings.models_dir, "model_versions"
    )
    registry.adopt(
        read_table(spark, data_dir, "model_versions").union(
            trained_versions_df.withColumn("stage", lit(CHALLENGER))
        )
    )
    previous_versions = registry.versions()
    challenger = load_stored_model(spark, challenger_settings.models_dir)
    champion = get_lineup(previous_versions).champion

    _, production_df = inputs.split_by_period(
        inputs.load_applications(spark, data_dir), settings
    )
    challenger_scores_df = workspace.save(
        "processed/challenger_scores", _score_default_risk(production_df, challenger)
    )
    champion_scores_df = _champion_scores(
        spark,
        production_df,
        champion,
        challenger_settings.models_dir,
        settings.models_dir or data_dir,
        data_dir,
    )
    evaluation_df = challenger_scores_df.unionByName(champion_scores_df).join(
        inputs.outcomes(spark, data_dir), KEY
    )
    selection = select_champion(evaluation_df, champion, [challenger.model_id])
    if selection.winner is not None:
        registry.crown(selection.winner, selection.auc)
    return registry.stages_since(previous_versions, selection.auc).filter(
        col("model_id").isin(champion, challenger.model_id)
    )


def compare_backends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train every configured backend on the same data and register the best by production AUC as a challenger."""
    train_df, production_df = map(
        inputs.labelled,
        inputs.split_by_period(inputs.load_applications(spark, data_dir), settings),
    )
    preprocessor = AllFeaturesPreprocessor.fit(train_df)

    def build_training_set(backend: Backend) -> TrainingSet:
        backend_preprocessor = preprocessor.suited_to(backend)
        max_rows = settings.row_limit(backend)
        return TrainingSet.build(
            train_df,
            TARGET,
            backend_preprocessor,
            max_rows=max_rows,
            fixed_order=backend.kind != "logistic",
        )

    backends_by_kind = {backend.kind: backend for backend in settings.backends.values()}
    training_sets = dict(
        zip(
            backends_by_kind,
            map_concurrently(spark, build_training_set, backends_by_kind.values()),
            strict=True,
        )
    )

    def train_and_evaluate(name: str) -> _TrainingResult:
        backend = settings.backends[name]
        model = Classifier.fit(training_sets[backend.kind], backend, settings.seed)
        scored_df = _compute_predictions(model, production_df, [KEY, TARGET])
        return _TrainingResult(
            name, model, scored_df, held_out_metrics(scored_df, TARGET)
        )

    results = map_concurrently(spark, train_and_evaluate, sorted(settings.backends))
    best = max(results, key=lambda result: result.metrics["auc"] or 0)
    backend_metadata = {
        result.name: {
            "parameters": asdict(result.model.backend),
            "metrics": result.metrics,
        }
        for result in results
    }
    name = f"approval_{best.name}"
    _register_model(
        spark,
        settings,
        "compare_backends",
        name,
        best.model,
        CHALLENGER,
        best=best.name,
        backends=backend_metadata,
    )
    scored_dfs = [
        result.scored.select(
            lit(result.name).alias("backend"),
            "*",
            lit(result.metrics["auc"]).cast("double").alias("auc"),
            lit(result is best).alias("is_best"),
        )
        for result in results
    ]
    return reduce(DataFrame.unionByName, scored_dfs)


def apply_trained_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    name: str = "approval",
    input_path: str | None = None,
) -> DataFrame:
    """Score applications with the latest version of the named model in the output directory's registry.

    Set ``input_path`` to score CSV or JSON files instead of the applications table.
    """
    model, loans, id_cols = _load_registered_model_and_loans(
        spark, data_dir, settings, name, input_path
    )
    return model.predict(loans, id_cols)


def explain_trained_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    name: str = "approval",
    input_path: str | None = None,
) -> DataFrame:
    """Compute a registered model's exact per-feature Shapley values, in log-odds, for each application.

    The model and applications are selected as in ``apply_trained_model``.
    """
    model, loans, id_cols = _load_registered_model_and_loans(
        spark, data_dir, settings, name, input_path
    )
    return model.explain(storage.repartition_if_small(loans, *id_cols), id_cols)


def vary_trained_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    name: str = "approval",
    input_path: str | None = None,
    feature: str = "credit_score",
    grid: Sequence[float] | None = None,
    average: bool = False,
) -> DataFrame:
    """Compute a registered model's individual conditional expectation (ICE) curves for one numeric input.

    Derived features are recomputed at each grid value, and grid values are truncated for integer inputs.
    If ``average`` is set, the curves are averaged into the model's partial dependence.
    """
    require_columns(NUMERIC_INPUTS, [feature], "the set of numeric inputs")
    grid_values = dict.fromkeys(grid or DEFAULT_GRIDS.get(feature, ()))
    if not grid_values:
        raise ValueError("at least one grid value is needed")
    model, loans, id_cols = _load_registered_model_and_loans(
        spark, data_dir, settings, name, input_path
    )
    exploded_df = storage.repartition_if_small(loans, *id_cols).withColumn(
        "grid_value", explode(array_of(map(double, grid_values), "double"))
    )
    perturbed_df = exploded_df.withColumn(
        feature, col("grid_value").try_cast(loans.schema[feature].dataType)
    )
    curves_df = model.predict(perturbed_df, [*id_cols, "grid_value"])
    if not average:
        return curves_df
    return curves_df.groupBy("grid_value").agg(
        count("*").alias("n"), avg("probability").alias("mean_probability")
    )


def _load_registered_model_and_loans(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    name: str,
    input_path: str | None,
) -> tuple[Classifier, DataFrame, list[str]]:
    """Return the latest version of the named model, the loans to score, and their identifier columns."""
    registry = Workspace(spark, settings.output_dir).registry()
    model_id = registry.find(name)
    if model_id is None:
        raise LookupError(f"no model named {name!r} is registered in the output folder")
    loans = (
        read_loans(spark, input_path)
        if input_path
        else inputs.load_applications(spark, data_dir, [KEY, *INPUTS])
    )
    id_cols = [KEY] if KEY in loans.columns else loans.columns
    return Classifier.load(spark, registry.model_path(model_id)), loans, id_cols


class _TrainingResult(NamedTuple):
    name: str
    model: Classifier
    scored: DataFrame
    metrics: dict


def _score_default_risk(loans: DataFrame, model: StoredModel) -> DataFrame:
    scored_df = scoring.score(
        scoring.model_inputs(loans, [model], [KEY]), [model], [KEY]
    )
    return scored_df.selectExpr("model_id", KEY, "probability AS score")


def _champion_scores(
    spark: SparkSession, loans: DataFrame, champion: int | None, *folders: str
) -> DataFrame:
    """Score with the champion from the first folder that has it, falling back to the last folder's score log."""
    for folder in folders if champion is not None else ():
        with suppress(LookupError):
            return _score_default_risk(
                loans, load_stored_model(spark, folder, champion)
            )
    return latest_scores(inputs.load_model_scores(spark, folders[-1], champion)).select(
        "model_id", KEY, "score"
    )


def _compute_predictions(
    model: Classifier, loans: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Materialize predictions so the metrics and the caller can reuse them without rescoring."""
    return storage.materialize(
        model.predict(storage.repartition_if_small(loans, KEY), passthrough_cols)
    )


def _register_model(
    spark: SparkSession,
    settings: Settings,
    job: str,
    name: str,
    model: Classifier,
    stage: str = CANDIDATE,
    **findings,
) -> None:
    workspace = Workspace(spark, settings.output_dir)
    metadata = {
        "parameters": {**asdict(model.backend), "seed": settings.seed},
        "importances": model.importances(),
        **findings,
    }
    model_id = workspace.registry().register(
        model, name, model.backend.kind, stage, metadata
    )
    workspace.report(job, model_id=model_id, **findings)
