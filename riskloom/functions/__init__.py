"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from riskloom.functions.columns import (
    add_days,
    as_flag,
    clip,
    days_between,
    fill_missing,
    format_id,
    month_key,
    month_start,
    nan_to_null,
    parse_date,
    replace_value,
    round_even,
    safe_ratio,
    seeded_unit,
    sum_if,
)

__all__ = [
    "add_days",
    "as_flag",
    "clip",
    "days_between",
    "fill_missing",
    "format_id",
    "month_key",
    "month_start",
    "nan_to_null",
    "parse_date",
    "replace_value",
    "round_even",
    "safe_ratio",
    "seeded_unit",
    "sum_if",
]
