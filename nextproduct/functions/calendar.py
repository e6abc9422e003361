"""Date rules: parsing, calendar-month arithmetic and billing periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextproduct.config import DEFAULT_CONFIG

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text, fmt: str = DEFAULT_CONFIG.date_format) -> Column:
    """Midnight of the day a date text names, as timestamp_ntz; null otherwise.

    With the default ISO format the whole text must be four year digits, two
    month digits and two day digits naming a real calendar day.
    """
    t = _col(text)
    day = F.try_to_date(t, fmt)
    if fmt == "yyyy-MM-dd":
        day = F.when(t.rlike(ISO_DAY), day)
    return day.cast("timestamp_ntz")


def month_diff(later, earlier) -> Column:
    """Signed calendar-month difference, ignoring the day of the month."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def shift_months(ts, months: int) -> Column:
    """Move a timestamp by whole calendar months, keeping the time of day.

    A day missing from the target month becomes that month's last day.
    """
    return _col(ts) + F.make_ym_interval(F.lit(0), F.lit(months))


def month_start(ts) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(_col(ts), "month")


def billing_months(period, table=None) -> Column:
    """Length in months of a billing period name; 1 for any other name."""
    table = DEFAULT_CONFIG.billing_months if table is None else table
    c = _col(period)
    out = F.lit(1)
    for name, months in reversed(list(table.items())):
        out = F.when(c == F.lit(name), F.lit(months)).otherwise(out)
    return out.cast("int")
