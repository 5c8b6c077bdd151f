"""Column expressions shared by the inventory operators.

Every function takes and returns :class:`pyspark.sql.Column` values built from
Spark's native expressions, so they stay inside whole-stage code generation.
"""

from fsledger.functions.columns import (
    age_days,
    average_mib,
    base_name,
    days_to_years,
    directory_of,
    int_div,
    legacy_name_key,
    null_extension_as_empty,
    parse_path_list,
    render_path_list,
    rounded_units,
    size_class,
    strip_replacement_chars,
    whole_units,
)

__all__ = [
    "age_days",
    "average_mib",
    "base_name",
    "days_to_years",
    "directory_of",
    "int_div",
    "legacy_name_key",
    "null_extension_as_empty",
    "parse_path_list",
    "render_path_list",
    "rounded_units",
    "size_class",
    "strip_replacement_chars",
    "whole_units",
]
