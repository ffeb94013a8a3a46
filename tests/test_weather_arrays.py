"""Tests for parsing entire weather arrays, using synthetic responses that include malformed ones."""

from pyspark.sql.functions import to_json, transform

from sunloom.functions.documents import (
    get_document_field,
    array_elements_as_json,
    with_parsed_json,
)
from sunloom.session import create_small_dataframe
from tests.support import tuples


def test_splitting_array_on_commas_matches_elementwise_serialization(spark):
    flat_arrays = [
        "[1, -2.50, null, true, 1e-7, -0.0, 123456789012345678901234567890]",
        "[null]",
        "[7]",
    ]
    edge_cases = [
        "[]",
        "null",
        "7",
        '"[1,2]"',
        '{"a": [1]}',
        '[1, "2,3"]',
        "[[1, 2], 3]",
        "[{}, 1]",
        "[1e999, 1]",
        "[[1]]",
    ]
    documents_df = with_parsed_json(
        create_small_dataframe(
            spark, [(text,) for text in flat_arrays + edge_cases], "text string"
        ),
        "text",
    )
    elementwise_json = transform(
        get_document_field("ARRAY<VARIANT>"), lambda element: to_json(element)
    )
    actual_df = documents_df.select(
        "text", array_elements_as_json(get_document_field("VARIANT"))
    )
    assert tuples(actual_df) == tuples(documents_df.select("text", elementwise_json))
