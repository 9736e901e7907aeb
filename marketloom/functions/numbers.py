"""Numeric parsing, relative changes and statistics that return null when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, sqrt, trim, try_divide, var_pop, when

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_decimal(text: Column) -> Column:
    """Trim spaces and parse decimal text as a finite double. Return null for input like ``.``, ``n/a`` or ``1,204.5``.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal.
    """
    trimmed = trim(text)
    number = trimmed.try_cast("double")
    return when(
        trimmed.rlike(_DECIMAL_PATTERN), when(F.abs(number) < float("inf"), number)
    )


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if either input is null or ``base`` is zero."""
    return try_divide(value, base) - 1


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return the relative change as a percentage."""
    return relative_change(value, base) * 100


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def value_range(value: Column | str) -> Column:
    """Compute the range (maximum minus minimum) of a column per group."""
    return F.max(value) - F.min(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the correlation of two non-null columns per group, returning null where ``corr`` would divide by zero."""
    return try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
