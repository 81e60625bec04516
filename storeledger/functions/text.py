"""Text cleaning: trimming, space collapsing, case and placeholder tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that mean "no value" in free-text master data.
NULL_TOKENS = ("N/A", "-", "")


def collapse_spaces(c: Column) -> Column:
    """Trim and collapse each run of white space to one space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def null_if_token(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens``."""
    return F.when(~c.isin(list(tokens)), c)


def title_words(c: Column) -> Column:
    """Each space-separated word with first letter upper-case, the rest lower-case."""
    words = F.split(collapse_spaces(c), " ")
    titled = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.when(c.isNotNull(), F.array_join(titled, " "))


def clean_token(c: Column, case: str | None = None, tokens: Iterable[str] | None = None) -> Column:
    """Trim, set case (``upper``/``lower``/None) and turn ``tokens`` into NULL."""
    out = F.trim(c)
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    if tokens is not None:
        out = null_if_token(out, tokens)
    return out
