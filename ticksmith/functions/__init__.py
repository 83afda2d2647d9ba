"""Column expressions shared by the jobs. All are built-in Spark expressions
(JVM side, whole-stage codegen) except the Black-Scholes helpers, which are
Arrow-batched pandas UDFs because Spark has no normal distribution function.
"""

from ticksmith.functions.columns import (
    local_date,
    mid_price,
    nan_to_null,
    normalize_side,
    safe_ratio,
    strip_space,
    text_to_count,
    text_to_date,
    text_to_number,
    whole_or_null,
)

__all__ = [
    "local_date",
    "mid_price",
    "nan_to_null",
    "normalize_side",
    "safe_ratio",
    "strip_space",
    "text_to_count",
    "text_to_date",
    "text_to_number",
    "whole_or_null",
]
