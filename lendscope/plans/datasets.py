"""Jobs that ingest, split and export loan data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lendscope.concurrency import map_concurrently
from lendscope.plans import inputs
from lendscope.schema import KEY, LOAN_COLUMNS, TARGET, EmptyDatasetError
from lendscope.settings import DEFAULTS, Settings
from lendscope.sources.csv_files import read_saved_csv, save_csv
from lendscope.sources.workspace import Workspace


def load_loan_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    csv_path: str | None = None,
    sep: str | None = None,
    encoding: str = "UTF-8",
    types: Mapping[str, str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Parse delivered CSV files into one typed loan table, and quarantine malformed lines.

    Args:
        csv_path: read these files, in the given ``encoding``, instead of the raw delivery tables.
        sep: a delimiter that overrides the per-file delimiters.
        types: column types that override or extend the declared schema.
        limit: the maximum number of records to return, in file and line order.
    """
    delivery = inputs.load_delivery(spark, data_dir, csv_path, sep, encoding, types)
    workspace = Workspace(spark, settings.output_dir)
    loaded_count, rejected_count = delivery.record_counts()
    if not loaded_count + rejected_count:
        raise EmptyDatasetError("the delivery")
    workspace.save("quarantine/loan_lines", delivery.rejected_lines())
    loans = delivery.loans()
    if limit is not None:
        loans = loans.orderBy("file_id", "line_no").limit(limit)
        loaded_count = min(loaded_count, limit)
    workspace.report(
        "load_loan_files",
        rows=loaded_count,
        columns=len(loans.columns),
        rejected_lines=rejected_count,
    )
    return loans


def validate_loan_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each expected file arrived, contains records and has the columns required for features."""
    return inputs.load_delivery(spark, data_dir).validate()


def split_dataset(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    target: str = TARGET,
    save: bool = True,
    input_path: str | None = None,
    read_options: Mapping | None = None,
) -> DataFrame:
    """Assign the labelled applications to stratified train and test sets, and optionally save both as CSV.

    Test size and seed come from the settings. Pass ``input_path`` to split CSV or JSON files instead.
    """
    loans = inputs.load_applications_or_files(spark, data_dir, input_path, read_options)
    split = inputs.approval_split(loans, settings, target)
    workspace = Workspace(spark, settings.output_dir)
    if save:
        subsets = {"train": split.train, "test": split.test}
        map_concurrently(
            spark,
            lambda name: save_csv(subsets[name], workspace.path(f"processed/{name}")),
            subsets,
        )
    workspace.report(
        "split_dataset",
        train=split.n_train,
        test=split.n_test,
        unlabelled=split.n_unlabelled,
    )
    return split.rows.select(KEY, target, "split")


def save_dataset_csv(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    name: str = "applications",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Export the applications as the CSV dataset ``processed/<name>``, and return the data read back from it."""
    loans = inputs.load_applications(spark, data_dir, [KEY, *LOAN_COLUMNS])
    path = Workspace(spark, settings.output_dir).path(f"processed/{name}")
    save_csv(loans, path, encoding=encoding)
    return read_saved_csv(spark, path, loans.schema, encoding=encoding)
