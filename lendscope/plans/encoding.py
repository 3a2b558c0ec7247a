"""Jobs that fit bins, weights of evidence and vocabularies on the training period and apply them."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators.binning import EvidenceWeights, QuantileBins
from lendscope.operators.vocabulary import Vocabularies
from lendscope.plans import inputs
from lendscope.schema import INPUTS, KEY, NUMERIC_INPUTS, TARGET, TEXT_INPUTS
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.workspace import Workspace


def quantile_binning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign every application's numeric inputs to the training period's quantile bins, and save the edges."""
    loans = inputs.load_applications(spark, data_dir)
    bins = QuantileBins.fit(
        inputs.filter_training_rows(loans, settings), NUMERIC_INPUTS, settings.bins
    )
    bins.save(
        spark, Workspace(spark, settings.output_dir).path("fitted/quantile_bins.json")
    )
    return bins.transform(loans).select(
        KEY, *(f"{name}_bin" for name in NUMERIC_INPUTS)
    )


def woe_binning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the weight of evidence for approval per input and bin, and save the bins and weights."""
    weights = _fit_woe(inputs.load_applications(spark, data_dir), settings)
    weights.save(
        Workspace(spark, settings.output_dir).path("fitted/weights_of_evidence")
    )
    return weights.table.select("feature", "bin", "approved", "refused", "woe")


def information_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the inputs by their information value for predicting approval."""
    return _fit_woe(
        inputs.load_applications(spark, data_dir), settings
    ).information_values()


def woe_encoding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode every application's inputs with the weights of evidence fitted on the training period."""
    loans = inputs.load_applications(spark, data_dir)
    encoded_df = _fit_woe(loans, settings).transform(loans)
    return encoded_df.select(KEY, *(f"{name}_woe" for name in INPUTS))


def category_encoding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Index and one-hot encode every application's text inputs, and save the training vocabularies."""
    loans = inputs.load_applications(spark, data_dir)
    vocabularies = Vocabularies.fit(
        inputs.filter_training_rows(loans, settings), TEXT_INPUTS
    )
    vocabularies.save(Workspace(spark, settings.output_dir).path("fitted/vocabularies"))
    return vocabularies.transform(loans.select(KEY, *TEXT_INPUTS)).drop(*TEXT_INPUTS)


def _fit_woe(loans: DataFrame, settings: Settings) -> EvidenceWeights:
    training_df = inputs.filter_training_rows(loans, settings)
    return EvidenceWeights.fit(
        training_df, TARGET, NUMERIC_INPUTS, TEXT_INPUTS, settings.bins
    )
