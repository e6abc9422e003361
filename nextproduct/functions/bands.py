"""Placing a value among percentile cut points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_of(value, cuts) -> Column:
    """Band 1..k+1 of a value for k non-decreasing cuts.

    The band is one plus the number of cuts at or below the value, so a value
    equal to a cut goes to the upper band. Null or NaN values get no band, and
    null cuts are ignored.
    """
    v = F.col(value) if isinstance(value, str) else value
    c = F.col(cuts) if isinstance(cuts, str) else cuts
    below = F.size(F.filter(c, lambda x: x.isNotNull() & (x <= v)))
    return F.when(v.isNotNull() & ~F.isnan(v), (F.lit(1) + below).cast("int"))
