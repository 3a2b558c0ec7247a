"""Jobs that profile loan applications and report data quality issues."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import profile
from lendscope.operators.sketches import approximate_percentiles
from lendscope.plans import inputs
from lendscope.schema import LOAN_COLUMNS, NUMERIC_INPUTS, TARGET
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.loan_files import read_loans
from lendscope.sources.tables import read_table
from lendscope.sources.workspace import Workspace


def profile_dataset(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    table: str = "loan_applications",
    examples: int = 5,
    input_path: str | None = None,
    read_options: Mapping | None = None,
) -> DataFrame:
    """Profile each column of a table, or of the CSV or JSON files at ``input_path``.

    Example values are selected by first occurrence, with rows ordered by the first column. The numeric,
    categorical and temporal column names are written to the job report.
    """
    df = (
        read_loans(spark, input_path, **read_options or {})
        if input_path
        else read_table(spark, data_dir, table)
    )
    summary = profile.summarize(df, df.columns[0], examples=examples)
    columns_by_kind = profile.column_kinds(df)
    Workspace(spark, settings.output_dir).report(
        "profile_dataset", table=input_path or table, **columns_by_kind
    )
    return summary


def profile_by_branch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing and distinct values per branch and loan column, to trace missing data to its source."""
    return profile.summarize_groups(
        inputs.load_applications(spark, data_dir), ["branch_id"], LOAN_COLUMNS
    )


def profile_cardinality_approx(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    table: str = "loan_applications",
) -> DataFrame:
    """Compute each column's missing value count and approximate cardinality in a single scan."""
    return profile.summarize_approximately(read_table(spark, data_dir, table))


def quantile_edges_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the 99 percentiles of each numeric input in a single scan."""
    return approximate_percentiles(
        inputs.load_applications(spark, data_dir), NUMERIC_INPUTS
    )


def target_distribution(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    target: str = TARGET,
    input_path: str | None = None,
    read_options: Mapping | None = None,
) -> DataFrame:
    """Compute the target class distribution for the applications table or the files at ``input_path``."""
    return profile.class_distribution(
        inputs.load_applications_or_files(spark, data_dir, input_path, read_options),
        target,
    )


def approval_rate_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the approval rate by score band, age group and credit history length, with all subtotals."""
    return profile.approval_cube(inputs.load_applications(spark, data_dir))


def unmapped_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find unmapped categorical values that silently fall back to a default encoding."""
    return profile.unmapped_values(inputs.load_applications(spark, data_dir))
