"""Batch scoring and explainability jobs for stored models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from lendscope import storage
from lendscope.functions.categories import decision
from lendscope.functions.periods import is_before
from lendscope.models import StoredModel
from lendscope.operators import explanations, scoring, shapley
from lendscope.operators.surrogates import explain_locally
from lendscope.plans import inputs
from lendscope.schema import INPUTS, KEY
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.workspace import Workspace

DEFAULT_GRIDS = {
    "credit_score": (300, 400, 500, 600, 700, 800, 900),
    "dti": (0.05, 0.1, 0.2, 0.3, 0.5),
    "loan_int_rate": (5, 10, 15, 20),
}


def score_applications(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    input_path: str | None = None,
    read_options: Mapping | None = None,
) -> DataFrame:
    """Score applications with every stored model and write the scores and decisions to ``processed/scores``.

    If ``input_path`` is set, score its CSV or JSON files and write to ``processed/input_scores`` instead.
    """
    models = inputs.load_models(spark, data_dir, settings)
    loans = inputs.load_applications_or_files(
        spark, data_dir, input_path, read_options, [KEY, *INPUTS]
    )
    scored_df = scoring.score(
        scoring.model_inputs(storage.repartition_if_small(loans, KEY), models, [KEY]),
        models,
        [KEY],
    )
    decision_col = decision("probability", settings.refusal_threshold).alias("decision")
    table_name = "processed/input_scores" if input_path else "processed/scores"
    return Workspace(spark, settings.output_dir).save(
        table_name, scored_df.select("model_id", KEY, "probability", decision_col)
    )


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute log loss and AUC on labelled loans at each boosting iteration of each stored tree model."""
    models = [
        model for model in inputs.load_models(spark, data_dir, settings) if model.trees
    ]
    return scoring.learning_curve(
        _load_labelled_inputs(spark, data_dir, models), models
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each stored model's permutation feature importance as the drop in AUC on labelled loans."""
    models = inputs.load_models(spark, data_dir, settings)
    return scoring.permutation_auc_drops(
        _load_labelled_inputs(spark, data_dir, models), models, KEY, settings.seed
    )


def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    grids: Mapping[str, Sequence[float]] | None = None,
) -> DataFrame:
    """Compute each stored model's mean predicted probability with one feature fixed at each grid value."""
    models = inputs.load_models(spark, data_dir, settings)
    scored_df = scoring.score_on_grid(
        inputs.load_model_inputs(spark, data_dir, models),
        models,
        grids or DEFAULT_GRIDS,
        [],
    )
    return scored_df.groupBy("model_id", "feature", "grid_value").agg(
        count("*").alias("n"), avg("probability").alias("mean_probability")
    )


def ice_curves(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    model_id: int | None = None,
    feature: str = "credit_score",
    grid: Sequence[float] | None = None,
) -> DataFrame:
    """Compute individual conditional expectation (ICE) curves for one feature, using the latest model by default."""
    model, features_df = _load_model_and_inputs(spark, data_dir, settings, model_id)
    scored_df = scoring.score_on_grid(
        features_df, [model], {feature: grid or DEFAULT_GRIDS.get(feature, ())}, [KEY]
    )
    return scored_df.select(KEY, "grid_value", "probability")


def shap_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact SHAP values on the margin scale for each stored model and application."""
    return _compute_contributions(spark, data_dir, settings).select(
        "model_id", KEY, "feature", "feature_value", "contribution", "base_value"
    )


def shap_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each stored model's features by mean absolute SHAP value and report their direction of effect."""
    return explanations.global_importance(
        _compute_contributions(spark, data_dir, settings)
    )


def shap_dependence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, *, bins: int = 20
) -> DataFrame:
    """Aggregate SHAP values by feature value bin to reveal threshold effects and nonlinearities."""
    return explanations.dependence_bins(
        _compute_contributions(spark, data_dir, settings), bins
    )


def shap_interactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure pairwise feature interaction strength in the stored tree models."""
    models = inputs.load_models(spark, data_dir, settings)
    return explanations.interaction_strength(
        inputs.load_model_inputs(spark, data_dir, models), models
    )


def shap_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each stored model's mean margin shift between training and production to its features."""
    models = inputs.load_models(spark, data_dir, settings)
    features_df = inputs.load_model_inputs(
        spark, data_dir, models, [KEY, "application_ts"]
    )
    contributions = shapley.contributions(features_df, models, ["application_ts"])
    return explanations.contribution_shifts(
        contributions, is_before("application_ts", settings.production_start)
    )


def refusal_reasons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    model_id: int | None = None,
    reasons: int = 3,
) -> DataFrame:
    """Return the top adverse action reasons for each refused application, using the latest model by default."""
    model, features_df = _load_model_and_inputs(spark, data_dir, settings, model_id)
    return explanations.adverse_action_reasons(
        features_df, model, KEY, settings.refusal_threshold, reasons
    )


def lime_explanations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    model_id: int | None = None,
    neighbours: int = 64,
    radius: float = 0.5,
) -> DataFrame:
    """Explain each prediction with a local linear surrogate (LIME), using the latest model by default."""
    model, features_df = _load_model_and_inputs(spark, data_dir, settings, model_id)
    return explain_locally(
        features_df,
        model,
        KEY,
        neighbours=neighbours,
        radius=radius,
        seed=settings.seed,
    )


def _load_model_and_inputs(
    spark: SparkSession, data_dir: str, settings: Settings, model_id: int | None
) -> tuple[StoredModel, DataFrame]:
    """Load a model and its inputs, or return a placeholder model and an empty DataFrame if none is stored."""
    stored_model = inputs.load_model(spark, data_dir, settings, model_id)
    model = stored_model or StoredModel(0, 0.0, (), {})
    return model, inputs.load_model_inputs(spark, data_dir, [model]).filter(
        lit(stored_model is not None)
    )


def _compute_contributions(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    models = inputs.load_models(spark, data_dir, settings)
    return shapley.contributions(
        inputs.load_model_inputs(spark, data_dir, models), models, [KEY]
    )


def _load_labelled_inputs(
    spark: SparkSession, data_dir: str, models: Sequence[StoredModel]
) -> DataFrame:
    labels = inputs.outcomes(spark, data_dir).select(KEY, "label")
    return inputs.load_model_inputs(spark, data_dir, models).join(labels, KEY)
