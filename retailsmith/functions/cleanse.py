"""Cleansing expressions for the silver layer.

Every function maps Columns to a Column built from Spark built-ins, so the
expressions stay inside whole-stage code generation and work the same in
batch and streaming plans.  Spark's ``trim`` removes spaces only (a tab
survives) and ``initcap`` title-cases space-separated words.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canon(c: ColumnOrName) -> Column:
    """``upper(trim(c))``: the normal form most code columns are matched in."""
    return F.upper(F.trim(_col(c)))


def canon_spaced(c: ColumnOrName) -> Column:
    """``upper(trim(c))`` after turning ``_`` into a space (``tienda_fisica``)."""
    return F.upper(F.trim(F.replace(_col(c), F.lit("_"), F.lit(" "))))


def lower_trim(c: ColumnOrName) -> Column:
    return F.lower(F.trim(_col(c)))


def canonicalize(c: ColumnOrName, mapping: Mapping[str, Sequence[str]],
                 normalizer: Callable[[Column], Column] = canon,
                 fallback: Callable[[Column], Column] | None = None) -> Column:
    """Map spelling variants of a code to its canonical value.

    ``mapping`` goes from the canonical value to the normalized spellings that
    mean it.  The value is normalized once; the first matching branch wins.
    Unknown values become NULL, or ``fallback(c)`` when given.  NULL stays NULL.
    """
    src = _col(c)
    norm = normalizer(src)
    expr = None
    for canonical, spellings in mapping.items():
        cond = norm.isin(list(spellings))
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    other = fallback(src) if fallback is not None else F.lit(None).cast("string")
    return expr.otherwise(other) if expr is not None else other


# Canonical codes and the normalized spellings accepted for each.
COUNTRIES = {  # matched on upper(trim); anything else is title-cased
    "Peru": ["PE", "PERU"],
    "Colombia": ["CO", "COLOMBIA"],
    "Mexico": ["MX", "MEXICO"],
    "Chile": ["CL", "CHILE"],
    "Argentina": ["AR", "ARGENTINA"],
}
SEGMENTS = {"Regular": ["REGULAR"], "VIP": ["VIP"], "Premium": ["PREMIUM"]}
CATEGORIES = {  # matched on lower(trim); anything else is title-cased
    "Deportes": ["deportes", "deporte"],
    "Juguetes": ["juguetes", "juguete"],
    "Electrónica": ["electronica"],
    "Hogar": ["hogar"],
    "Moda": ["moda"],
    "Belleza": ["belleza"],
    "Libros": ["libros"],
}
PRODUCT_STATUSES = {"Active": ["ACTIVE"], "Discontinued": ["DISCONTINUED", "DISC"]}
CHANNELS = {"Web": ["WEB"], "App": ["APP"], "Tienda": ["TIENDA", "TIENDA FISICA"]}
ORDER_STATUSES = {"Pending": ["PENDING"], "Completed": ["COMPLETED"],
                  "Cancelled": ["CANCELLED"], "Shipped": ["SHIPPED"]}
PAYMENT_METHODS = {"Credit Card": ["CREDIT CARD"], "Debit Card": ["DEBIT CARD"],
                   "PayPal": ["PAYPAL"], "Cash": ["CASH", "EFECTIVO"]}
PAYMENT_STATUSES = {"Approved": ["APPROVED"], "Pending": ["PENDING"],
                    "Failed": ["FAILED"], "Refunded": ["REFUNDED"]}
TICKET_STATUSES = {"Open": ["OPEN"], "In Progress": ["IN PROGRESS"], "Closed": ["CLOSED"]}
PRIORITIES = {"Low": ["LOW"], "Medium": ["MEDIUM"], "High": ["HIGH", "URGENTE", "ALTA"]}
# Click event types, matched on the letters of the lower-cased value.
EVENT_TYPES = {"product_view": ["productview"], "add_to_cart": ["addtocart"],
               "purchase": ["purchase", "purchased"]}


def clean_name(c: ColumnOrName) -> Column:
    """Trim and title-case a person or product name."""
    return F.initcap(F.trim(_col(c)))


def clean_email(c: ColumnOrName) -> Column:
    """Trim and lower-case; an empty result becomes NULL."""
    return F.nullif(lower_trim(c), F.lit(""))


def clean_phone(c: ColumnOrName) -> Column:
    """Normalize a phone number.

    NULL, blank or fewer than 7 digits -> NULL (the digit count includes a
    leading ``00``); a leading ``+`` keeps ``+`` and the digits; a leading
    ``00`` becomes ``+`` and the digits after it; otherwise digits only.
    """
    raw = _col(c)
    trimmed = F.trim(raw)
    digits = F.regexp_replace(raw, r"[^0-9]", "")
    return (F.when(raw.isNull() | (trimmed == "") | (F.length(digits) < 7), F.lit(None).cast("string"))
            .when(trimmed.startswith("+"), F.concat(F.lit("+"), digits))
            .when(trimmed.startswith("00"),
                  F.concat(F.lit("+"), F.regexp_replace(F.substring(trimmed, 3, 1 << 30), r"[^0-9]", "")))
            .otherwise(digits))


def clean_country(c: ColumnOrName) -> Column:
    return canonicalize(c, COUNTRIES, canon, lambda s: F.initcap(F.trim(s)))


def clean_segment(c: ColumnOrName) -> Column:
    return canonicalize(c, SEGMENTS, canon)


def clean_category(c: ColumnOrName) -> Column:
    return canonicalize(c, CATEGORIES, lower_trim, lambda s: F.initcap(F.trim(s)))


def clean_product_status(c: ColumnOrName) -> Column:
    return canonicalize(c, PRODUCT_STATUSES, canon)


def clean_channel(c: ColumnOrName) -> Column:
    return canonicalize(c, CHANNELS, canon_spaced)


def clean_order_status(c: ColumnOrName) -> Column:
    return canonicalize(c, ORDER_STATUSES, canon)


def clean_payment_method(c: ColumnOrName) -> Column:
    return canonicalize(c, PAYMENT_METHODS, canon_spaced)


def clean_payment_status(c: ColumnOrName) -> Column:
    return canonicalize(c, PAYMENT_STATUSES, canon)


def clean_ticket_status(c: ColumnOrName) -> Column:
    return canonicalize(c, TICKET_STATUSES, canon_spaced)


def clean_priority(c: ColumnOrName) -> Column:
    return canonicalize(c, PRIORITIES, canon)


def clean_event_type(c: ColumnOrName) -> Column:
    """Keep only the letters of the lower-cased type, then map to a known type."""
    return canonicalize(c, EVENT_TYPES, lambda s: F.regexp_replace(F.lower(s), r"[^\p{L}]", ""))


def negative_to_null(c: ColumnOrName) -> Column:
    """A negative amount becomes NULL; zero and NULL are kept."""
    v = _col(c)
    return F.when(v < 0, F.lit(None)).otherwise(v)


def is_negative(c: ColumnOrName) -> Column:
    """True exactly when the value is negative (NULL gives false)."""
    return F.coalesce(_col(c) < 0, F.lit(False))


def differs_by_more_than(a: ColumnOrName, b: ColumnOrName, tolerance: str = "0.01") -> Column:
    """``|a - b| > tolerance`` in exact decimals; false when either side is NULL."""
    return F.coalesce(F.abs(_col(a) - _col(b)) > F.lit(tolerance).cast("decimal(4,2)"), F.lit(False))
