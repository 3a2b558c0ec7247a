"""Helpers for loading and filtering the input tables, shared across jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendscope import storage
from lendscope.functions.periods import is_before, is_on_or_after
from lendscope.models import StoredModel
from lendscope.operators.ranking import count_scores
from lendscope.operators.scores import known_outcomes, latest_scores, scored_cases
from lendscope.operators.scoring import model_inputs
from lendscope.operators.split import Split, stratified_split
from lendscope.schema import INPUTS, KEY, TARGET
from lendscope.settings import Settings
from lendscope.sources.deliveries import Delivery, delivery_from_files
from lendscope.sources.loan_files import read_loans
from lendscope.sources.registry import Lineup, get_lineup
from lendscope.sources.stored_models import load_stored_model, load_stored_models
from lendscope.sources.tables import read_table

BY_MODEL = ("model_id",)


def load_applications(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Load the loan applications. If ``columns`` is given, only those columns need to exist."""
    return read_table(spark, data_dir, "loan_applications", columns)


def load_applications_or_files(
    spark: SparkSession,
    data_dir: str,
    input_path: str | None,
    read_options: Mapping | None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Load ``columns`` from the applications table, or all columns from CSV or JSON files at ``input_path`` if set."""
    return (
        read_loans(spark, input_path, **read_options or {})
        if input_path
        else load_applications(spark, data_dir, columns)
    )


def split_by_period(
    loans: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Split applications into the training and production periods."""
    cutoff = settings.production_start
    return loans.filter(is_before("application_ts", cutoff)), loans.filter(
        is_on_or_after("application_ts", cutoff)
    )


def labelled(loans: DataFrame) -> DataFrame:
    """Return the applications labelled as approved or rejected."""
    return loans.filter(f"{TARGET} IN (0, 1)")


def filter_training_rows(loans: DataFrame, settings: Settings) -> DataFrame:
    """Return the labelled applications from the training period."""
    return labelled(split_by_period(loans, settings)[0])


def approval_split(loans: DataFrame, settings: Settings, target: str = TARGET) -> Split:
    """Return the stratified train/test split shared by all jobs. Only 0 and 1 are valid approval labels."""
    classes = (0, 1) if target == TARGET else None
    return stratified_split(
        loans,
        target,
        [KEY],
        test_size=settings.test_size,
        seed=settings.seed,
        classes=classes,
    )


def load_delivery(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    sep: str | None = None,
    encoding: str = "UTF-8",
    column_types: Mapping[str, str] | None = None,
) -> Delivery:
    """Load the metadata and lines of CSV files submitted by branches, or of the files at ``csv_path`` if set."""
    if csv_path:
        return delivery_from_files(
            spark, csv_path, sep=sep or ",", encoding=encoding, types=column_types
        )
    files_df = read_table(spark, data_dir, "loan_files")
    files_df = files_df.withColumn("sep", lit(sep)) if sep else files_df
    return Delivery(
        files_df, read_table(spark, data_dir, "loan_file_lines"), column_types
    )


def load_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each model's latest valid score per application."""
    return latest_scores(read_table(spark, data_dir, "model_scores"))


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the known loan outcomes, with ``label`` set to 1 for a default."""
    return known_outcomes(read_table(spark, data_dir, "loan_outcomes"))


def load_cases(
    spark: SparkSession, data_dir: str, positive_label: int = 1
) -> DataFrame:
    """Load each model's latest valid score per loan with a known outcome, along with the loan's ``label``."""
    scores_df = read_table(spark, data_dir, "model_scores")
    return scored_cases(
        scores_df, read_table(spark, data_dir, "loan_outcomes"), positive_label
    )


def calibration_counts(
    spark: SparkSession, data_dir: str, scores_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the score counts used to fit calibrations, from cases whose latest score predates production."""
    cases_df = scored_cases(scores_df, read_table(spark, data_dir, "loan_outcomes"))
    return count_scores(
        cases_df.filter(is_before("scored_ts", settings.production_start)), BY_MODEL
    )


def load_current_lineup(spark: SparkSession, data_dir: str) -> Lineup:
    """Load the current champion and challengers from the model registry."""
    return get_lineup(read_table(spark, data_dir, "model_versions"))


def load_model_scores(
    spark: SparkSession, data_dir: str, model_id: int | None
) -> DataFrame:
    """Load one model's logged scores using predicate pushdown. The result is empty if ``model_id`` is None."""
    return read_table(spark, data_dir, "model_scores").filter(
        col("model_id") == model_id
    )


def load_models(
    spark: SparkSession, data_dir: str, settings: Settings
) -> list[StoredModel]:
    """Load the models whose terms or trees are stored in the registry tables."""
    return load_stored_models(spark, settings.models_dir or data_dir)


def load_model(
    spark: SparkSession, data_dir: str, settings: Settings, model_id: int | None
) -> StoredModel | None:
    """Load the stored model with the given ID, which must exist. Without an ID, load the latest model, if any."""
    return load_stored_model(spark, settings.models_dir or data_dir, model_id)


def load_model_inputs(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[StoredModel],
    passthrough_cols: Sequence[str] = (KEY,),
) -> DataFrame:
    """Load ``passthrough_cols`` and model features per application, repartitioning small inputs for parallelism."""
    return model_inputs(
        storage.repartition_if_small(
            load_applications(spark, data_dir, [*passthrough_cols, *INPUTS]),
            *passthrough_cols,
        ),
        models,
        passthrough_cols,
    )
