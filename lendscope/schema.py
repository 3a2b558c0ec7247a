"""Schemas for the lending tables, and dataset validation helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from lendscope.functions.sql import quoted

LOAN_TYPES = {
    "person_age": "double",
    "person_gender": "string",
    "person_education": "string",
    "person_income": "double",
    "person_emp_exp": "int",
    "person_home_ownership": "string",
    "loan_amnt": "double",
    "loan_intent": "string",
    "loan_int_rate": "double",
    "loan_percent_income": "double",
    "cb_person_cred_hist_length": "double",
    "credit_score": "int",
    "previous_loan_defaults_on_file": "string",
    "loan_status": "int",
}

KEY = "application_id"
TARGET = "loan_status"
LOAN_COLUMNS = tuple(LOAN_TYPES)
INPUTS = tuple(name for name in LOAN_COLUMNS if name != TARGET)
NUMERIC_INPUTS = tuple(name for name in INPUTS if LOAN_TYPES[name] != "string")
TEXT_INPUTS = tuple(name for name in INPUTS if LOAN_TYPES[name] == "string")

TABLE_TYPES = {
    "loan_applications": {
        "application_id": "bigint",
        "branch_id": "bigint",
        "application_ts": "timestamp_ntz",
        **LOAN_TYPES,
    },
    "application_amendments": {
        "amendment_id": "bigint",
        "application_id": "bigint",
        "amended_ts": "timestamp_ntz",
        "withdrawn": "boolean",
        **LOAN_TYPES,
    },
    "loan_files": {
        "file_id": "bigint",
        "branch_id": "bigint",
        "file_name": "string",
        "received_ts": "timestamp_ntz",
        "sep": "string",
    },
    "loan_file_lines": {"file_id": "bigint", "line_no": "int", "line": "string"},
    "scoring_requests": {
        "request_id": "bigint",
        "branch_id": "bigint",
        "requested_ts": "timestamp_ntz",
        "received_ts": "timestamp_ntz",
        "payload": "string",
    },
    "model_scores": {
        "score_id": "bigint",
        "model_id": "bigint",
        "application_id": "bigint",
        "scored_ts": "timestamp_ntz",
        "score": "double",
    },
    "loan_outcomes": {
        "application_id": "bigint",
        "reported_ts": "timestamp_ntz",
        "defaulted": "int",
    },
    "loan_exposures": {
        "application_id": "bigint",
        "as_of_date": "date",
        "ead": "double",
        "lgd": "double",
    },
    "model_versions": {
        "model_id": "bigint",
        "model_name": "string",
        "backend": "string",
        "stage": "string",
        "registered_ts": "timestamp_ntz",
        "intercept": "double",
    },
    "model_terms": {
        "model_id": "bigint",
        "feature": "string",
        "center": "double",
        "weight": "double",
    },
    "model_nodes": {
        "model_id": "bigint",
        "tree_no": "int",
        "node_no": "int",
        "feature": "string",
        "threshold": "double",
        "missing_left": "boolean",
        "node_value": "double",
        "cover": "bigint",
    },
    "pricing_terms": {
        "terms_id": "bigint",
        "purpose": "string",
        "funding_cost": "double",
        "operating_cost": "double",
        "profit_margin": "double",
        "lgd": "double",
    },
}


class MissingColumnsError(ValueError):
    """Raised when a dataset is missing required columns; ``columns`` lists all of them."""

    def __init__(self, dataset: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"{dataset} lacks the columns: {', '.join(self.columns)}")


class EmptyDatasetError(ValueError):
    """Raised when a dataset is empty but at least one row is required."""

    def __init__(self, dataset: str = "the dataset"):
        super().__init__(f"{dataset} holds no record")


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())


def require_columns(
    available: Iterable[str], required: Iterable[str], dataset: str = "the dataset"
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    available_cols = set(available)
    missing_cols = [name for name in required if name not in available_cols]
    if missing_cols:
        raise MissingColumnsError(dataset, missing_cols)


def require_rows(df: DataFrame, dataset: str = "the dataset") -> None:
    """Raise ``EmptyDatasetError`` if the DataFrame is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise EmptyDatasetError(dataset)
