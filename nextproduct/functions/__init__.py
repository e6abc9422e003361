"""Column expressions shared by the jobs; all run inside the JVM."""

from nextproduct.functions.calendar import (
    billing_months,
    month_diff,
    month_start,
    parse_date,
    shift_months,
)
from nextproduct.functions.text import (
    alias_product,
    is_active_status,
    is_excluded_product,
    join_key,
    parse_price,
    status_class,
)
from nextproduct.functions.bands import band_of

__all__ = [
    "alias_product",
    "band_of",
    "billing_months",
    "is_active_status",
    "is_excluded_product",
    "join_key",
    "month_diff",
    "month_start",
    "parse_date",
    "parse_price",
    "shift_months",
    "status_class",
]
