"""Column expressions for cleaning text keys and names (all JVM-side, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with UNICODE_CHARACTER_CLASS, so \s also covers U+00A0 and other Unicode spaces.
_EDGE_WS = r"(?U)^\s+|\s+$"
_ANY_WS_RUN = r"(?U)\s+"
# Quote and space characters stripped from both ends of product names.
_EDGE_QUOTES = "^[\"' ]+|[\"' ]+$"
# A campaign suffix: space, a dash (hyphen, en dash U+2013, em dash U+2014), space, then the rest.
_FIRST_KEEP_BEFORE_SUFFIX = "(?s)^(.+?)(?: [-–—] .*)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, _EDGE_WS, "")


def is_blank(c: Column) -> Column:
    """NULL, empty, or only white space."""
    return c.isNull() | (strip_ws(c) == "")


def nonblank(c: Column) -> Column:
    """The value with its edges stripped, or NULL when blank."""
    s = strip_ws(c)
    return F.when(s != "", s)


def name_key(c: Column) -> Column:
    """Name match key: no-break space and tatweel become spaces, white space collapses, trimmed.

    Case and all other characters are kept; NULL stays NULL.
    """
    spaced = F.translate(c, "\u00a0\u0640", "  ")
    return strip_ws(F.regexp_replace(spaced, _ANY_WS_RUN, " "))


def clean_product_name(c: Column) -> Column:
    """Product name without surrounding quotes or trailing campaign suffixes.

    Strips ASCII quotes and spaces at both ends, removes everything from the first
    `` - `` / `` – `` / `` — `` separator that has text before it, strips again and
    collapses runs of spaces. NULL or blank gives ''. Cleaning is idempotent.
    """
    first = F.regexp_replace(F.coalesce(c, F.lit("")), _EDGE_QUOTES, "")
    kept = F.regexp_extract(first, _FIRST_KEEP_BEFORE_SUFFIX, 1)
    again = F.regexp_replace(kept, _EDGE_QUOTES, "")
    return F.regexp_replace(again, " {2,}", " ")


def json_style_key(c: Column) -> Column:
    """camelCase, spaces and dashes to snake_case: ``orderCreatedAt`` -> ``order_created_at``."""
    split = F.regexp_replace(c, "([a-z])([A-Z])", "$1_$2")
    return F.lower(F.regexp_replace(split, "[ -]", "_"))


def header_style_key(c: Column) -> Column:
    """Sheet header key: lower case, runs outside ``a-z0-9_`` become ``_``, edges trimmed of ``_``.

    There is no camel-case split; an all-Arabic header gives ''.
    """
    low = F.regexp_replace(F.lower(strip_ws(c)), "[^a-z0-9_]+", "_")
    return F.regexp_replace(low, "^_+|_+$", "")
