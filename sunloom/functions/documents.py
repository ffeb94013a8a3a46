"""Strict JSON parsing.

``from_json`` accepts trailing garbage and nulls an entire array if one element has the wrong type.
Parsing to VARIANT validates the text once, and only the mistyped element becomes null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_substr,
    split,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from sunloom.functions import ColumnOrName

# The parser's string length limit. A longer document may be rejected even if it is valid JSON.
MAX_STRING_LENGTH = 20_000_000

_END_SENTINEL = "end of document"
# Matches the contents of an array with no strings or nested values, where every comma is a delimiter.
_FLAT_ARRAY_PATTERN = r'(?<=^\[)[^"{\[\]]++(?=\]\z)'


def with_parsed_json(df: DataFrame, text_col: str) -> DataFrame:
    """Add a ``document`` column with the parsed JSON, or null unless the text is exactly one valid JSON value.

    The parser stops after the first value, so the text is wrapped in an array and is considered complete
    only if the next element is the end sentinel. Access the result with ``get_document_field``.
    """
    wrapped = try_parse_json(concat(lit("["), text_col, lit(f',"{_END_SENTINEL}"]')))
    is_complete = try_variant_get("document", "$[1]", "string") == _END_SENTINEL
    return df.withColumn("document", wrapped).withColumn(
        "document", when(is_complete, col("document"))
    )


def get_document_field(schema: str, field: Column | str | None = None) -> Column:
    """Return the document, or one of its fields, cast to ``schema``; values that cannot be cast become null.

    Pass a Column as ``field`` to use a per-row path, such as ``entries[2].values``.
    """
    if isinstance(field, Column):
        return try_variant_get("document", concat(lit("$[0]."), field), schema)
    return try_variant_get("document", f"$[0].{field}" if field else "$[0]", schema)


def json_number(value: ColumnOrName) -> Column:
    """Convert a VARIANT holding a finite JSON number to a double; values like ``"12"`` and ``true`` become null."""
    return parse_json_number(to_json(value))


def parse_json_number(text: ColumnOrName) -> Column:
    """Parse JSON text as a double, with the same rules as ``json_number``."""
    # A failed cast throws an exception inside Spark, which is too slow for a value as common as null.
    return nullif(text, lit("null")).try_cast("double")


def array_elements_as_json(value: ColumnOrName) -> Column:
    """Serialize each element of a VARIANT array to JSON; return null if the value is not an array.

    Building a VARIANT per element costs several times as much as parsing the document, so a flat array
    is serialized once and split on commas.
    """
    flat_elements = split(regexp_substr(to_json(value), lit(_FLAT_ARRAY_PATTERN)), ",")
    variant_elements = try_variant_get(value, "$", "ARRAY<VARIANT>")
    return coalesce(
        flat_elements, transform(variant_elements, lambda element: to_json(element))
    )
