"""Parsing for scoring service requests, whose ``payload`` is a loan application encoded as a JSON object."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    expr,
    isnotnull,
    json_object_keys,
    lit,
    when,
)

from lendscope.functions.parsing import (
    json_number,
    parse_json_object,
    json_text,
    truncate_long_numbers,
)
from lendscope.schema import INPUTS, NUMERIC_INPUTS

MALFORMED = "malformed"
MISSING_FIELDS = "missing_fields"
COMPLETE = "complete"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each payload, adding the 13 input columns, ``missing_fields`` (names of absent inputs) and ``status``.

    A payload is malformed unless it is exactly one JSON object. A key set to JSON null counts as present.
    Numeric inputs accept numbers and decimal strings, preserving the fractional part. Text inputs accept
    strings. Any other value becomes null. Supports both batch and streaming DataFrames.
    """
    # Listing the keys requires a second parse, so only do it when at least one input is null.
    has_all_inputs = expr(" AND ".join(f"_body.{name} IS NOT NULL" for name in INPUTS))
    missing_fields = array_join(
        array_except(lit(list(INPUTS)), json_object_keys("_text")), ","
    )
    status = (
        when(col("_body").isNull(), MALFORMED)
        .when(col("missing_fields") != "", MISSING_FIELDS)
        .otherwise(COMPLETE)
    )
    inputs = {
        name: (json_number if name in NUMERIC_INPUTS else json_text)(f"_body.{name}")
        for name in INPUTS
    }
    return (
        requests.withColumn("_text", truncate_long_numbers("payload"))
        .withColumn("_body", parse_json_object("_text", INPUTS))
        .withColumn(
            "missing_fields",
            when(has_all_inputs, "").when(isnotnull("_body"), missing_fields),
        )
        .withColumns({"status": status, **inputs})
        .drop("_text", "_body")
    )
