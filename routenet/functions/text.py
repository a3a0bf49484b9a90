"""Text column expressions: null tokens, white-space stripping, codes."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Null tokens of the feeds: a field that is exactly one of these is missing.
DEFAULT_NULL_TOKENS: tuple[str, ...] = ("\\N", "")

#: Compatibility preset: the feed tokens plus the words pandas reads as missing by default.
PANDAS_NULL_TOKENS: tuple[str, ...] = (
    "\\N", "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

#: Characters counted as white space when stripping or splitting, as a Java regex class:
#: ASCII controls tab to carriage return, the file/group/record/unit separators,
#: space, next-line, and every Unicode separator (which includes the no-break space).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]"

#: The same characters as a plain string, for ``trim``: the ASCII ones listed above plus
#: every code point whose Unicode category is a separator (Zs, Zl, Zp).
WHITESPACE_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85" + "".join(
    chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp") and c != 0x20
)
_TOKEN = rf"[^\t\n\x0B\f\r\x1C-\x1F \x{{85}}\p{{Z}}]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> Column:
    """NULL where the raw value is exactly one of ``tokens``; other values unchanged."""
    c = col_of(c)
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens), c)


def strip_text(c: Column | str) -> Column:
    """Remove all outer white space, including tabs and no-break spaces."""
    return F.trim(col_of(c), F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """NULL for the empty string, the value otherwise."""
    c = col_of(c)
    return F.when(c != "", c)


def clean_text(c: Column | str) -> Column:
    """Strip a field whose null tokens are already NULL; empty-after-strip becomes NULL."""
    return blank_to_null(strip_text(c))


def upper_code(c: Column | str) -> Column:
    return F.upper(col_of(c))


def clean_code(c: Column | str) -> Column:
    """A stripped, upper-cased code, or NULL."""
    return upper_code(clean_text(c))


def split_tokens(c: Column | str) -> Column:
    """Array of the tokens of a text split on runs of white space; empty text gives []."""
    return F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(_TOKEN), 0)


def contains_literal(c: Column | str, text: str) -> Column:
    """Plain substring test; NULL is read as the empty string."""
    return F.coalesce(col_of(c), F.lit("")).contains(text)


def concat_key(*cols: Column | str) -> Column:
    """Join values with ``-``; NULL is read as empty (never a NULL key)."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("-", *parts)
