"""Column expressions. All use Spark built-ins and are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def prevent_inlining(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so that the optimizer cannot inline it into downstream operators.

    Catalyst pushes a filter through a projection by inlining the expression of every column it
    references, which would parse the same text repeatedly. Generator expressions cannot be inlined.
    """
    return explode(array(expr))
