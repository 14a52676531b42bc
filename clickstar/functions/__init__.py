"""Column expressions shared by the operators."""

from clickstar.functions.exprs import (
    EVENT_TYPES,
    SALE_TYPES,
    day_name,
    exact_ratio,
    is_type,
    percent,
    sunday_week,
    top_n,
)

__all__ = [
    "EVENT_TYPES",
    "SALE_TYPES",
    "day_name",
    "exact_ratio",
    "is_type",
    "percent",
    "sunday_week",
    "top_n",
]
