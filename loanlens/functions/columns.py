"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

# Text that reads fully as a decimal number (optional sign, digits with an
# optional fraction, optional exponent), allowing surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col(name: str) -> Column:
    """A column reference that is safe for names holding spaces, dots or slashes."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_float_type(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_numeric_type(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)


def is_string_type(dtype: DataType) -> bool:
    return isinstance(dtype, StringType)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; every other value, null included, passes unchanged."""
    return F.when(~F.isnan(c), c)


def missing(c: Column, float_column: bool = True) -> Column:
    """True when the value is null, or NaN for a float column."""
    return (c.isNull() | F.isnan(c)) if float_column else c.isNull()


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when an operand is null or NaN or the denominator is 0."""
    return F.try_divide(nan_to_null(num).cast("double"),
                        F.nullif(nan_to_null(den).cast("double"), F.lit(0.0)))


def ieee_ratio(num: Column, den: Column) -> Column:
    """num / den with floating-point rules: x/0 is +-infinity and 0/0 is NaN.

    Spark's ANSI division raises on a zero divisor; request scoring needs the
    infinite value so that it can report it.
    """
    n = num.cast("double")
    d = den.cast("double")
    return (F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
            .when(d != 0, n / d)
            .when(n > 0, F.lit(float("inf")))
            .when(n < 0, F.lit(float("-inf")))
            .otherwise(F.lit(float("nan"))))


def equals_flag(c: Column, value) -> Column:
    """1 when the column equals ``value``, 0 otherwise (null gives 0)."""
    return c.eqNullSafe(F.lit(value)).cast("int")


def null_flag(c: Column) -> Column:
    """1 when the value is null (or NaN), else 0."""
    return F.coalesce(missing(c), F.lit(False)).cast("int")


def balanced_sum(terms: Iterable[Column]) -> Column:
    """Sum many column terms as a balanced tree, keeping expressions shallow."""
    terms = list(terms)
    if not terms:
        return F.lit(0.0)
    while len(terms) > 1:
        paired = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
