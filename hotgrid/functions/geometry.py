"""Column expressions that turn raw geometry and time text into typed values.

Every parser here is a plain Spark expression, so it runs inside whole-stage
codegen and never leaves the JVM. Invalid input becomes null instead of
failing the job; callers decide whether null means "drop", "quarantine" or
"fail".
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction and exponent.
# The JVM's double parser also accepts "1d", "0x1p3", "NaN" and "Infinity",
# which are not coordinates. Inside Spark the text is held to the characters
# of a decimal literal before the cast, which together with a successful
# cast and a finite result admits exactly the decimal forms below; the
# pattern is the same rule for parameters parsed in Python.
NUMBER_BODY = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_CHARS = "0123456789+-.eE"

# Pickup times are 24-hour 'YYYY-MM-DD HH:MM:SS', every field zero-padded:
# separators at fixed positions and digits everywhere else.
TIMESTAMP_SEPARATORS = {5: "-", 8: "-", 11: " ", 14: ":", 17: ":"}

_INF = float("inf")


def _finite_or_null(text: Column) -> Column:
    """Trimmed decimal text as a double; null when unreadable, inf when the
    text is a decimal too large for a double."""
    t = F.trim(text)
    return F.when(F.length(F.translate(t, DECIMAL_CHARS, "")) == 0, t.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Trimmed decimal text as a finite double, else null."""
    v = _finite_or_null(text)
    return F.when(F.abs(v) < F.lit(_INF), v)


def split_fields(text: Column, strip_parens: bool = False) -> Column:
    """Comma-separated fields of the trimmed text, trailing empty fields kept."""
    if strip_parens:
        text = F.translate(text, "()", "")
    return F.split(F.trim(text), ",", -1)


def parse_numbers(text: Column, n: int, strip_parens: bool = False) -> list[Column]:
    """The text's comma-separated fields as n finite doubles, all null unless
    there are exactly n fields and every one is a finite decimal.

    Fields are cut with substring_index and counted by their commas: plain
    string scans with no regular expression and no intermediate array, all
    inside whole-stage codegen. Catalyst copies these expressions into every
    filter that tests them, so each copy is kept cheap.
    """
    if strip_parens:
        text = F.translate(text, "()", "")
    t = F.trim(text)
    commas = F.length(t) - F.length(F.replace(t, F.lit(","), F.lit("")))
    fields = [F.substring_index(F.substring_index(t, ",", i + 1), ",", -1) for i in range(n)]
    values = [_finite_or_null(f) for f in fields]
    ok = commas == n - 1
    for v in values:
        ok = ok & F.coalesce(F.abs(v) < F.lit(_INF), F.lit(False))
    return [F.when(ok, v) for v in values]


def number_parts(text: Column, n: int, strip_parens: bool = False, prefix: str = "_hg_") -> dict[str, Column]:
    """The unconditional pieces of parsing n comma-separated numbers.

    Returns named columns: the comma count, and per field its cast value and
    whether it holds only decimal characters. None of them sits inside a
    conditional, so Spark's common-subexpression elimination shares the
    trimmed text and each field between them; :func:`assemble_numbers` then
    combines the pieces into the n values.
    """
    if strip_parens:
        text = F.replace(F.replace(text, F.lit("("), F.lit("")), F.lit(")"), F.lit(""))
    t = F.trim(text)
    parts = {f"{prefix}commas": F.length(t) - F.length(F.replace(t, F.lit(","), F.lit("")))}
    for i in range(n):
        field = F.trim(F.substring_index(F.substring_index(t, ",", i + 1), ",", -1))
        parts[f"{prefix}chars{i}"] = F.length(F.translate(field, DECIMAL_CHARS, "")) == 0
        parts[f"{prefix}value{i}"] = field.try_cast("double")
    return parts


def assemble_numbers(n: int, prefix: str = "_hg_") -> list[Column]:
    """The n finite values from the columns of :func:`number_parts`, all null
    unless there are exactly n fields and each is a finite decimal."""
    ok = F.col(f"{prefix}commas") == n - 1
    for i in range(n):
        ok = ok & F.col(f"{prefix}chars{i}") & (F.abs(F.col(f"{prefix}value{i}")) < F.lit(_INF))
    ok = F.coalesce(ok, F.lit(False))
    return [F.when(ok, F.col(f"{prefix}value{i}")) for i in range(n)]


def point_fields(text: Column, strip_parens: bool = False) -> tuple[Column, Column]:
    """(x, y) from 'x,y' text; both null unless exactly two finite numbers."""
    x, y = parse_numbers(text, 2, strip_parens)
    return x, y


def rect_fields(text: Column) -> tuple[Column, Column, Column, Column]:
    """(xmin, ymin, xmax, ymax) from 'x1,y1,x2,y2' text with corners in any order.

    All four are null unless the text holds exactly four finite numbers.
    """
    a, b, c, d = parse_numbers(text, 4)
    return F.least(a, c), F.least(b, d), F.greatest(a, c), F.greatest(b, d)


def parse_wallclock(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (trimmed, 24-hour) as TIMESTAMP_NTZ, else null.

    Impossible dates such as 30 February are null; they never roll over.
    """
    t = F.trim(text)
    shape = (F.length(t) == 19) & (F.translate(t, "0123456789", "") == F.lit("-- ::"))
    for pos, sep in TIMESTAMP_SEPARATORS.items():
        shape = shape & (F.substring(t, pos, 1) == F.lit(sep))
    return F.when(shape, t.try_cast("timestamp_ntz"))


def contains(xmin: Column, ymin: Column, xmax: Column, ymax: Column, x: Column, y: Column) -> Column:
    """Closed-box containment: edges and corners count."""
    return x.between(xmin, xmax) & y.between(ymin, ymax)


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance in coordinate units, written as sqrt of squares so the
    boundary rounds the same way everywhere."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def within(x1: Column, y1: Column, x2: Column, y2: Column, d) -> Column:
    """Inclusive distance test; a negative distance matches nothing."""
    return planar_distance(x1, y1, x2, y2) <= d


def bucket_index(value: Column, width: float) -> Column:
    """floor(value / width) as a long, clamped so that huge coordinates cannot
    overflow. Clamping only merges far-away buckets, which adds candidates but
    never loses a match."""
    q = F.least(F.greatest(value / F.lit(float(width)), F.lit(-1e15)), F.lit(1e15))
    return F.floor(q)


def _number_text(field: str) -> float:
    text = field.strip(" ")
    if not re.fullmatch(NUMBER_BODY, text):
        raise ValueError(f"not a number: {field!r}")
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"not a finite number: {field!r}")
    return value


def parse_point_text(text: str) -> tuple[float, float]:
    """Parse a query parameter 'x,y' by the same rules as point columns."""
    fields = (text or "").strip(" ").split(",")
    if len(fields) != 2:
        raise ValueError(f"point needs two numbers: {text!r}")
    x, y = (_number_text(f) for f in fields)
    return x, y


def parse_rect_text(text: str) -> tuple[float, float, float, float]:
    """Parse a query parameter 'x1,y1,x2,y2' into (xmin, ymin, xmax, ymax)."""
    fields = (text or "").strip(" ").split(",")
    if len(fields) != 4:
        raise ValueError(f"rectangle needs four numbers: {text!r}")
    a, b, c, d = (_number_text(f) for f in fields)
    return min(a, c), min(b, d), max(a, c), max(b, d)
