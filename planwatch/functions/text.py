"""Column expressions for sheet text: trimming, flags, lists and encodings.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of text: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks (``trim`` only drops spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c) -> Column:
    """Trimmed text, with blank text as NULL."""
    t = strip_ws(c)
    return F.when(t != "", t)


def parse_flag(c) -> Column:
    """``TRUE``/``FALSE`` in any case, padded or not, to a boolean; anything else to NULL."""
    u = F.upper(strip_ws(c))
    return F.when(u == "TRUE", F.lit(True)).when(u == "FALSE", F.lit(False))


def parse_list(c) -> Column:
    """Split a comma- and/or newline-separated list; entries trimmed, blanks dropped.

    Order and repeats are kept; NULL or blank text gives an empty array.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), r"[,\n]")
    return F.filter(F.transform(parts, lambda x: strip_ws(x)), lambda x: x != "")


def split_comma_list(c) -> Column:
    """Split a comma list, trim entries and drop blanks (settings lists)."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), ",")
    return F.filter(F.transform(parts, lambda x: strip_ws(x)), lambda x: x != "")


def unescape_newlines(c) -> Column:
    """Turn literal backslash-r-backslash-n and backslash-n sequences into newlines."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"\\r\\n", "\n"), r"\\n", "\n")


def form_encode(c) -> Column:
    """``application/x-www-form-urlencoded`` encoding of UTF-8 text (space as ``+``)."""
    return F.url_encode(_col(c))


def contains_ci(c, text: str) -> Column:
    """Case-insensitive literal substring test; NULL text never matches."""
    return F.coalesce(F.lower(_col(c)).contains(F.lower(F.lit(text))), F.lit(False))
