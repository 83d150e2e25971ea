"""Column expressions shared by every operator."""

from loanlens.functions.columns import (
    DECIMAL_TEXT, balanced_sum, col, equals_flag, ieee_ratio, is_float_type,
    is_numeric_type, is_string_type, missing, nan_to_null, null_flag, safe_ratio, sigmoid,
)

__all__ = [
    "DECIMAL_TEXT", "balanced_sum", "col", "equals_flag", "ieee_ratio",
    "is_float_type", "is_numeric_type", "is_string_type", "missing", "nan_to_null",
    "null_flag", "safe_ratio", "sigmoid",
]
