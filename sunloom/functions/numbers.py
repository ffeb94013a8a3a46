"""Numeric parsing and null handling. The library always represents missing values as null, never NaN."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from sunloom.functions import ColumnOrName, as_column

# Differences up to this size are floating-point noise.
FLOAT_TOLERANCE = 1e-9
# Quantities up to this size (a watt, a millimetre) are treated as zero.
NEAR_ZERO_THRESHOLD = 1e-6

# Strings that represent a missing value in delimited files.
NULL_TOKENS = ("N/A", "-", "ND", "NA", "NaN", "NULL", "null", "None", "n/a", "")

# An integer, or a number with a decimal point; sign and exponent are optional.
_NUMBER_PATTERN = r"^ *+[+-]?(?=\.?\d)\d*+(?:\.\d*+)?(?:[eE][+-]?\d++)? *\z"
# Fast path for the common format. It cannot overflow a double, so no second cast is needed to check for that.
_PLAIN_NUMBER_PATTERN = r"^-?\d{1,308}+(?:\.\d*+)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither infinite nor NaN (which Spark orders above infinity); null stays null."""
    return F.abs(value) < math.inf


def all_finite(columns: Iterable[ColumnOrName]) -> Column:
    """Return a predicate that is true when all ``columns`` are finite."""
    return reduce(operator.and_, map(is_finite, columns))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is negative or near zero."""
    return when(
        as_column(denominator) > NEAR_ZERO_THRESHOLD, try_divide(numerator, denominator)
    )


def is_null_token(text: ColumnOrName) -> Column:
    """Check whether the text exactly matches one of ``NULL_TOKENS``."""
    return as_column(text).isin(*NULL_TOKENS)


def null_if_token(text: ColumnOrName) -> Column:
    """Replace null tokens with null, leaving other text unchanged."""
    return when(~is_null_token(text), as_column(text))


def parse_number(text: ColumnOrName) -> Column:
    """Parse text as a double, ignoring surrounding spaces; return null on invalid input or overflow.

    A plain cast would also accept ``NaN``, ``Infinity``, ``12d`` and ``0x1p3``.
    """
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), number).when(
        text.rlike(_NUMBER_PATTERN), finite_or_null(number)
    )
