"""Tests for the ``parse_number`` fast path for plain decimals. The input strings are synthetic."""

import re

from sunloom.functions.numbers import parse_number
from sunloom.session import create_small_dataframe
from tests.support import physical_plan, tuples


def test_plain_decimal_is_cast_once_and_double_overflow_returns_null(spark):
    expected = {
        text: float(text)
        for text in ("-0.25", "7.", "9" * 308 + ".9", "1" + "0" * 308, "0" * 400 + "7")
    }
    expected |= dict.fromkeys(["2" + "0" * 308, "-" + "9" * 309, "7\n", "-", "1.2.3"])
    texts_df = create_small_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    assert dict(tuples(texts_df.withColumn("number", parse_number("text")))) == expected
    plan = physical_plan(
        spark.range(1)
        .selectExpr("string(id) AS text")
        .select(parse_number("text").alias("number"))
    )
    assert re.search(r"CASE WHEN RLIKE\((?:(?!WHEN).)* THEN try_cast", plan)
