"""Staged field cleaning: strip once, then null blanks, then parse numbers.

Composing the column functions of ``routenet.functions`` directly repeats the
white-space regex inside every use of a value (a parsed whole number refers to its text
a dozen times).  Here each stage is its own projection, and each later stage refers to
the previous one by column name; Catalyst keeps stages apart when merging them would
repeat an expensive expression, so every regex runs once per field per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routenet.functions.numeric import exact_decimal, whole_number
from routenet.functions.text import strip_text

@dataclass(frozen=True)
class Field:
    """How one output column is made from one raw text column.

    ``kind`` is ``text`` (stripped), ``code`` (stripped, upper-cased), ``raw`` (as read),
    ``bigint`` or ``int`` (whole numbers) or ``decimal`` (rounded to ``scale``).
    """

    out: str
    source: str
    kind: str = "text"
    precision: int = 0
    scale: int = 0


def clean_fields(df: DataFrame, fields: list[Field], keep: list[str] = (), present: bool = False) -> DataFrame:
    """Project ``keep`` columns plus one cleaned column per field.

    Each stage refers to the previous stage's value once wherever it can (numbers go
    text -> exact decimal -> whole or rounded value, each in one expression), so even
    when the optimizer folds a filter down through the stages the work is not repeated.
    With ``present=True`` each non-raw field also gets ``<out>__present``: the raw value wasn't
    missing, though it may be blank (so ``present and value is NULL`` means it failed to parse).
    """
    keep = list(keep)
    raw = [f for f in fields if f.kind == "raw"]
    parsed = [f for f in fields if f.kind != "raw"]
    sources = sorted({f.source for f in parsed})
    stripped = {s: f"__s_{s}" for s in sources}
    carried = [F.col(c) for c in keep] + [F.col(f"__r_{f.out}") for f in raw]
    # Stage 1: strip every source column once.
    s1 = df.select(*keep, *[F.col(f.source).alias(f"__r_{f.out}") for f in raw],
                   *[strip_text(s).alias(stripped[s]) for s in sources])
    # Stage 2: blank text is missing, codes are upper-cased, numbers become exact decimals
    # (text that is not a number extracts as '' and casts to NULL).
    s2_cols = list(carried)
    for f in parsed:
        s = F.col(stripped[f.source])
        if f.kind in ("text", "code"):
            text = F.when(s != "", s)
            s2_cols.append((F.upper(text) if f.kind == "code" else text).alias(f"__v_{f.out}"))
        elif f.kind in ("bigint", "int"):
            s2_cols.append(whole_number(s, f.kind).alias(f"__v_{f.out}"))
        else:
            s2_cols.append(exact_decimal(s).alias(f"__v_{f.out}"))
        if present:
            s2_cols.append(s.isNotNull().alias(f"{f.out}__present"))
    s2 = s1.select(*s2_cols)
    # Stage 3: final types.
    out = [F.col(c) for c in keep]
    for f in fields:
        if f.kind == "raw":
            out.append(F.col(f"__r_{f.out}").alias(f.out))
            continue
        v = F.col(f"__v_{f.out}")
        if f.kind in ("text", "code"):
            out.append(v.alias(f.out))
        elif f.kind in ("bigint", "int"):
            out.append(v.alias(f.out))
        elif f.kind == "decimal":
            out.append(F.round(v, f.scale).try_cast(f"decimal({f.precision},{f.scale})").alias(f.out))
        else:
            raise ValueError(f"unknown field kind {f.kind}")
        if present:
            out.append(F.col(f"{f.out}__present"))
    return s2.select(*out)
