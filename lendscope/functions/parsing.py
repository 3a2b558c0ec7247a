"""Column expressions for parsing CSV lines and JSON payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    get,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    size,
    transform,
    when,
)

from lendscope.functions.sql import quoted

# Missing-value markers that spreadsheets and data tools write to CSV files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECIMAL_NUMBER = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = "seal"
# Matches a JSON string, or a digit sequence too long for its trailing digits to affect a double.
_STRING_OR_LONG_DIGITS = r'("(?:[^"\\]++|\\.)*+"?)|(\d{330})\d++'


def file_position_columns() -> list[Column]:
    """Return ``file_name``, ``split_start`` and ``order_in_split``, which sort scanned rows in source file order."""
    return [
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("order_in_split"),
    ]


def split_fields(line_col: str, separator_col: str) -> Column:
    """Split a line on a single-character separator, except inside double quotes. Quotes are preserved."""
    line_col = quoted(line_col)
    separator_col = quoted(separator_col)
    escaped_separator = rf"IF({separator_col} RLIKE '[A-Za-z0-9]', {separator_col}, concat('\\', {separator_col}))"
    field_pattern = f"""concat({escaped_separator}, '((?:[^"', {escaped_separator}, ']++|"[^"]*+"?)*+)')"""
    return expr(f"""IF(contains({line_col}, '"'),
               regexp_extract_all(concat({separator_col}, {line_col}), {field_pattern}, 1),
               split({line_col}, {escaped_separator}))""")


def has_unclosed_quote(line_col: str) -> Column:
    """Return whether a line contains an odd number of double quotes."""
    line_col = quoted(line_col)
    return expr(
        f"""(octet_length({line_col}) - octet_length(replace({line_col}, '"', ''))) % 2 = 1"""
    )


def unquote_sql(field: str) -> str:
    """Build SQL that strips a field's enclosing quotes and unescapes the doubled quotes inside them."""
    is_quoted = (
        f"""startswith({field}, '"') AND endswith({field}, '"') AND {field} != '"'"""
    )
    return f"""IF({is_quoted}, replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def cast_field(col_name: str, data_type: str) -> Column:
    """Cast a CSV field to the given type, returning null for missing-value markers and invalid values."""
    text = quoted(col_name)
    if data_type in ("float", "double"):
        return expr(f"CAST({_parse_decimal_sql(text)} AS {data_type})")
    if data_type in _INTEGER_TYPES:
        integer_sql = f"try_cast({_parse_integer_sql(text)} AS {data_type})"
        return expr(
            rf"IF({text} RLIKE r'\A *+[+-]?+[0-9]++ *+\z', try_cast({text} AS {data_type}), {integer_sql})"
        )
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(f"try_cast(IF({text} IN ({markers}), NULL, {text}) AS {data_type})")


def truncate_long_numbers(payload_col: str) -> Column:
    """Truncate insignificant digits in long JSON numbers. Spark's parser rejects numbers over 1,000 digits."""
    text = col(quoted(payload_col))
    return when(
        octet_length(text) > 1000, regexp_replace(text, _STRING_OR_LONG_DIGITS, "$1$2")
    ).otherwise(text)


def parse_json_object(payload_col: str, keys: Sequence[str]) -> Column:
    """Parse the given keys into a struct of variants, or return null unless the payload is exactly one JSON object.

    A field is null if its key is absent or its value is an object with duplicate keys. Spark's parser stops
    after the first value and ignores trailing content. The payload is therefore wrapped in an array that ends
    in a sentinel containing the payload's hash, which the parser only reaches if the payload is well-formed.
    """
    payload_hash = f"xxhash64({quoted(payload_col)})"
    wrapped_json = expr(
        f"""concat('[', {quoted(payload_col)}, ',{{"{_SENTINEL}":', {payload_hash}, '}}]')"""
    )
    fields_ddl = ", ".join(f"{quoted(key)}: variant" for key in (*keys, _SENTINEL))

    def unwrap_if_valid(items: Column) -> Column:
        is_valid = (size(items) == 2) & (
            get(items, 1)[_SENTINEL].try_cast("bigint") == expr(payload_hash)
        )
        return when(is_valid, get(items, 0))

    parsed = from_json(wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON)
    return transform(array(parsed), unwrap_if_valid)[0]


def json_text(member: str) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return expr(
        f"IF(schema_of_variant({member}) = 'STRING', try_cast({member} AS STRING), NULL)"
    )


def json_number(member: str) -> Column:
    """Return a variant as a double if it is a JSON number or a decimal numeric string, otherwise null."""
    return expr(f"""CASE schema_of_variant({member})
              WHEN 'STRING' THEN {_parse_decimal_sql(f"try_cast({member} AS STRING)")}
              WHEN 'BOOLEAN' THEN NULL
              ELSE try_cast({member} AS DOUBLE)
            END""")


def _parse_decimal_sql(text: str) -> str:
    return f"IF({text} RLIKE r'{_DECIMAL_NUMBER}', try_cast({text} AS DOUBLE), NULL)"


def _parse_integer_sql(text: str) -> str:
    """Build SQL that parses a decimal string exactly if it is an integer after applying its exponent."""
    digits = f"replace(regexp_extract({text}, '[0-9.]+', 0), '.', '')"
    trailing_zeros = f"length({digits}) - length(trim(TRAILING '0' FROM {digits}))"
    scale = rf"length(regexp_extract({text}, r'\.([0-9]*)', 1))"
    exponent = f"zeroifnull(try_cast(regexp_extract({text}, '[eE]([+-]?[0-9]+)', 1) AS DOUBLE))"
    return f"""CASE WHEN {text} NOT RLIKE r'{_DECIMAL_NUMBER}' THEN NULL
                    WHEN {digits} NOT RLIKE '[1-9]' THEN 0
                    WHEN {exponent} + {trailing_zeros} >= {scale} AND abs(try_cast({text} AS DOUBLE)) < 1e19
                    THEN try_cast({text} AS DECIMAL(20, 0)) END"""
