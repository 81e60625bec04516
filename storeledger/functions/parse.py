"""Typed parsing of text fields.

Each parser returns the typed value, or NULL when the text cannot be read.
``cast_failed`` then tells a failed cast from a NULL input.  Jobs compute
the typed columns in one projection and the failure flags in the next, so
each parse runs once per row rather than once per use.  Formats are gated
by a single regular expression and their parts are cut out by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optional minus, digits, and optionally a point followed by digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# An integer may carry a point only when the fraction is all zeros.
INTEGER_PATTERN = r"^-?[0-9]+(\.0+)?$"
# sold_at formats, tried in this order: yyyy-MM-dd HH:mm:ss, then dd.MM.yyyy HH:mm.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DOTTED_DATETIME = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}$"
# Date formats, tried in this order: yyyy-MM-dd, then dd.MM.yyyy.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DOTTED_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
CARD_PATTERN = r"^[0-9]{16}$"


def cast_failed(raw: Column, value: Column) -> Column:
    """True when a non-NULL input gave no value."""
    return raw.isNotNull() & value.isNull()


def _number_text(raw: Column) -> Column:
    return F.translate(F.trim(raw), ",", ".")


def decimal_value(raw: Column, precision: int, scale: int) -> Column:
    """Trimmed text with a comma or point as decimal separator, to DECIMAL(p, s)."""
    text = _number_text(raw)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(T.DecimalType(precision, scale)))


def int_value(raw: Column) -> Column:
    """Trimmed whole number to INT; a fraction other than zeros fails."""
    text = _number_text(raw)
    whole = F.substring_index(text, ".", 1)
    return F.when(text.rlike(INTEGER_PATTERN), whole.try_cast(T.IntegerType()))


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _timestamp(ok: Column, y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    valid = ok & (h < 24) & (mi < 60) & (s < 60)
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def sold_at_value(raw: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, else ``dd.MM.yyyy HH:mm``; impossible dates give NULL.

    ``try_make_timestamp_ntz`` assembles wall time, independent of the
    session time zone, and rejects dates such as 30 February.
    """
    t = F.trim(raw)
    iso = _timestamp(t.rlike(ISO_DATETIME), _part(t, 1, 4), _part(t, 6, 2), _part(t, 9, 2), _part(t, 12, 2), _part(t, 15, 2), _part(t, 18, 2))
    dotted = _timestamp(t.rlike(DOTTED_DATETIME), _part(t, 7, 4), _part(t, 4, 2), _part(t, 1, 2), _part(t, 12, 2), _part(t, 15, 2), F.lit(0))
    return F.coalesce(iso, dotted)


def date_value(raw: Column) -> Column:
    """``yyyy-MM-dd``, else ``dd.MM.yyyy``; impossible dates give NULL."""
    t = F.trim(raw)
    zero = F.lit(0)
    iso = _timestamp(t.rlike(ISO_DATE), _part(t, 1, 4), _part(t, 6, 2), _part(t, 9, 2), zero, zero, zero)
    dotted = _timestamp(t.rlike(DOTTED_DATE), _part(t, 7, 4), _part(t, 4, 2), _part(t, 1, 2), zero, zero, zero)
    return F.coalesce(iso, dotted).cast("date")


def is_card_number(raw: Column) -> Column:
    """True when the trimmed text is exactly 16 digits."""
    return F.trim(raw).rlike(CARD_PATTERN)


def card_value(raw: Column) -> Column:
    """A loyalty card number passes only as exactly 16 digits after trimming."""
    return F.when(is_card_number(raw), F.trim(raw))


# Pairs (value, failed) for callers that use a parse once.
def parse_decimal(raw: Column, precision: int, scale: int) -> tuple[Column, Column]:
    v = decimal_value(raw, precision, scale)
    return v, cast_failed(raw, v)


def parse_int(raw: Column) -> tuple[Column, Column]:
    v = int_value(raw)
    return v, cast_failed(raw, v)


def parse_sold_at(raw: Column) -> tuple[Column, Column]:
    v = sold_at_value(raw)
    return v, cast_failed(raw, v)


def parse_date(raw: Column) -> tuple[Column, Column]:
    v = date_value(raw)
    return v, cast_failed(raw, v)


def parse_card(raw: Column) -> tuple[Column, Column]:
    v = card_value(raw)
    return v, cast_failed(raw, v)
