"""Column expressions: dates, safe arithmetic, id checks, keyed random numbers and lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"^\s+|\s+$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: str | Column) -> Column:
    """Trim all leading and trailing white space (not only the space character)."""
    return F.regexp_replace(_c(col), _WS, "")


# ---------------------------------------------------------------- dates

def reformat_date(col: str | Column, src: str = "yyyyMMdd", dst: str = "yyyy-MM-dd") -> Column:
    """Rewrite a text date from one pattern to another; unparsable text gives null."""
    return F.date_format(F.try_to_date(_c(col), src), dst)


def shift_date(col: str | Column, days: int, src: str = "yyyy-MM-dd", dst: str | None = None) -> Column:
    """Calendar-day shift of a text date, written in ``dst`` (default: the input pattern)."""
    return F.date_format(F.date_add(F.try_to_date(_c(col), src), days), dst or src)


def days_since(col: str | Column, as_of: str | Column, col_pattern: str = "yyyy-MM-dd HH:mm:ss",
               as_of_pattern: str = "yyyy-MM-dd") -> Column:
    """Calendar days from the date part of a timestamp text to ``as_of``; null when unparsable."""
    start = F.try_to_date(F.substring(_c(col), 1, 10), "yyyy-MM-dd")
    start = F.when(F.try_to_timestamp(_c(col), F.lit(col_pattern)).isNotNull(), start)
    end = F.try_to_date(F.lit(as_of) if isinstance(as_of, str) else as_of, as_of_pattern)
    return F.datediff(end, start)


# ---------------------------------------------------------------- arithmetic and predicates

def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, or 0 when an operand is null or the denominator is 0."""
    n, d = _c(num), _c(den)
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(0.0)).otherwise(n.cast("double") / d.cast("double"))


def valid_numeric_id(col: str | Column) -> Column:
    """True when the text, trimmed of white space, is ASCII digits with value 1 .. 2^63-1."""
    t = strip_ws(col)
    return F.coalesce(
        t.rlike("^[0-9]+$") & (t.try_cast("decimal(38,0)") >= 1)
        & (t.try_cast("decimal(38,0)") <= F.lit(9223372036854775807).cast("decimal(38,0)")),
        F.lit(False))


def threshold_label(col: str | Column, threshold: float) -> Column:
    """1 when strictly above the threshold, else 0 (null gives 0)."""
    return F.when(_c(col) > threshold, 1).otherwise(0).cast("int")


# ---------------------------------------------------------------- keyed random numbers

def keyed_uniform(cols: Sequence[str | Column], seed: int) -> Column:
    """A uniform number in [0, 1) that depends only on the given values and the seed.

    Unlike ``rand()``, it does not change with partitioning or row order, so a
    sample or split is reproducible on any cluster layout.
    """
    h = F.xxhash64(*[_c(c) for c in cols], F.lit(int(seed)))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


# ---------------------------------------------------------------- lists

def split_tokens(col: str | Column, pattern: str, lower: bool = False) -> Column:
    """Split a delimited list into tokens, dropping empty ones; null gives an empty array."""
    c = F.lower(_c(col)) if lower else _c(col)
    parts = F.split(F.coalesce(c, F.lit("")), pattern, -1)
    return F.filter(parts, lambda x: x != "")
