"""Number parsing and arithmetic expressions.

Feed numbers are text.  A value parses when, after stripping, it is an optional sign,
digits with an optional decimal point before, among or after them, and an optional
exponent (``12``, ``-3.5``, ``.5``, ``12.``, ``7e3``).
Anything else (``12d``, ``1200ft``, ``approx 300``, ``N/A``) is NULL.  Integer columns
take whole values only, so ``12.0`` is 12 and ``12.5`` is NULL.  Parsing goes through an
exact decimal, never a double, so large ids and rounding stay exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from routenet.functions.text import clean_text, col_of, strip_text

#: Accepted shape of a number, after stripping.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Exact intermediate type: holds every 64-bit integer and 18 decimal places.
_EXACT = "decimal(38,18)"

#: Plain integer text.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

#: Numbers that decimal(38,18) holds without rounding, so that 1e-19 isn't taken for 0.
UNROUNDED_PATTERN = (
    r"^[+-]?([0-9]+(\.[0-9]{0,18}0*)?|\.[0-9]{1,18}0*)([eE]\+?[0-9]+)?\z"
    r"|^[+-]?([0-9]+(\.[0-9]{0,9})?|\.[0-9]{1,9})[eE]-[0-9]\z"
)

#: A decimal(38,18) rendered as text is whole when its fraction is all zeros; zero may be 0E-18.
WHOLE_TEXT = r"^(-?[0-9]+(?=\.0+$)|0(?=E-[0-9]+$))"


def exact_decimal(stripped: Column | str) -> Column:
    """Stripped text as decimal(38,18); text that is not a number extracts as '' -> NULL."""
    return F.regexp_extract(col_of(stripped), NUMBER_PATTERN, 0).try_cast(_EXACT)


def whole_number(stripped: Column | str, dtype: str = "bigint") -> Column:
    """Stripped text as a whole number of ``dtype`` (``bigint`` or ``int``), or NULL.

    Plain integer text (nearly every value) casts directly; only for other text does
    the exact route run: number pattern, decimal(38,18), whole-value check on its text,
    then a range-checked cast.  ``coalesce`` evaluates the exact route lazily, and each
    step refers to the text once, so a filter pushed through it stays cheap.
    """
    s = col_of(stripped)
    exact = F.regexp_extract(s, UNROUNDED_PATTERN, 0).try_cast(_EXACT)
    whole = F.regexp_extract(exact.cast("string"), WHOLE_TEXT, 1).try_cast(dtype)
    return F.coalesce(F.regexp_extract(s, INTEGER_PATTERN, 0).try_cast(dtype), whole)


def parse_exact(c: Column | str) -> Column:
    """The text, stripped, as decimal(38,18), or NULL if it is not a number."""
    return exact_decimal(strip_text(c))


def parse_whole(c: Column | str, dtype: str = "bigint") -> Column:
    """A whole number of ``dtype`` (``bigint`` or ``int``); fractions and overflow are NULL."""
    return whole_number(strip_text(c), dtype)


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """A decimal rounded half up to ``scale`` places; values that do not fit are NULL."""
    return F.round(parse_exact(c), scale).try_cast(f"decimal({precision},{scale})")


def is_present(raw: Column | str) -> Column:
    """True when a field whose null tokens are already NULL holds non-blank text."""
    return clean_text(raw).isNotNull()


def coalesce_add(a: Column | str, b: Column | str) -> Column:
    """NULL counts as zero on both sides."""
    return F.coalesce(col_of(a), F.lit(0)) + F.coalesce(col_of(b), F.lit(0))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole in decimal arithmetic, rounded half up to decimal(5,2)."""
    ratio = F.lit(Decimal("100.0")) * col_of(part).cast("decimal(20,0)") / col_of(whole).cast("decimal(20,0)")
    return F.round(ratio, 2).cast("decimal(5,2)")
