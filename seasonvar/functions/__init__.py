"""Column expressions: lenient casts, calendar parts and safe column names."""

from seasonvar.functions.casts import (
    PLAIN_DECIMAL,
    calendar_month,
    calendar_year,
    is_plain_decimal,
    to_calendar_date,
    to_int_truncated,
    to_plain_double,
)
from seasonvar.functions.names import (
    SPECIAL_CHARACTERS,
    ColumnNameCollisionError,
    safe_name,
    safe_name_expr,
    safe_names,
    sanitize_columns,
)

__all__ = [
    "PLAIN_DECIMAL",
    "SPECIAL_CHARACTERS",
    "ColumnNameCollisionError",
    "calendar_month",
    "calendar_year",
    "is_plain_decimal",
    "safe_name",
    "safe_name_expr",
    "safe_names",
    "sanitize_columns",
    "to_calendar_date",
    "to_int_truncated",
    "to_plain_double",
]
