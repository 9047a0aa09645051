"""Column expressions that use only built-in Spark functions, so they benefit from codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(col), lit(0))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Return true if the values differ, using a null-safe comparison."""
    return ~as_column(left).eqNullSafe(as_column(right))
