"""Text rules of the extract: status, price, product names and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextproduct.config import DEFAULT_CONFIG

# White space trimmed around a price: the ASCII space, tab and line-break characters.
WHITE_SPACE = " \t\n\x0b\f\r"

# A decimal number: optional sign, digits, at most one point, one digit at least.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active_status(status, active=DEFAULT_CONFIG.active_statuses) -> Column:
    """True when the status is exactly one of the active texts, else false."""
    return F.coalesce(_col(status).isin(list(active)), F.lit(False))


def status_class(status, active=DEFAULT_CONFIG.active_statuses) -> Column:
    """'ativo' for an active status text, 'inativo' for anything else or null."""
    return F.when(is_active_status(status, active), F.lit("ativo")).otherwise(F.lit("inativo"))


def parse_price(text) -> Column:
    """Decimal-comma price text as a double; null unless it is a plain number.

    Every ',' becomes '.', surrounding white space is trimmed, and what is left
    must be a decimal number. '1.234,56' thus becomes '1.234.56' and is null.
    """
    t = F.btrim(F.translate(_col(text), ",", "."), F.lit(WHITE_SPACE))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def is_paying(price) -> Column:
    """A finite price above zero.

    NaN sorts above every number in Spark, infinity included, so the upper
    bound also rejects NaN; a null price gives null, which filters drop.
    """
    p = _col(price)
    return (p > 0) & (p < F.lit(float("inf")))


def is_excluded_product(product, excluded=DEFAULT_CONFIG.excluded_products) -> Column:
    """True for retired products; a null product is never excluded."""
    return F.coalesce(_col(product).isin(list(excluded)), F.lit(False))


def alias_product(product, aliases=None) -> Column:
    """Rewrite exact known spelling variants; every other value is kept."""
    aliases = DEFAULT_CONFIG.product_aliases if aliases is None else aliases
    c = _col(product)
    out = c
    for variant, canonical in aliases.items():
        out = F.when(c == F.lit(variant), F.lit(canonical)).otherwise(out)
    return out


def join_key(products) -> Column:
    """Display text of a product list: its non-null elements, no separator."""
    return F.array_join(F.array_compact(_col(products)), "")
