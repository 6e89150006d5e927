"""Date reading.

A text date reads only when, after stripping spaces, it has exactly the expected
layout (a four-digit year, one- or two-digit month and day) and names a real calendar
day. Anything else, trailing text and two-digit years included, gives NULL; the
checked variant stops the job on a non-null value that does not read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecare.functions.text import col_of, strip

# Supported layouts, in Spark datetime pattern letters.
ISO = "yyyy-M-d"
DAY_FIRST_SLASH = "d/M/yyyy"
DAY_FIRST_DASH = "d-M-yyyy"
MONTH_FIRST_DASH = "M-d-yyyy"


def _pattern(fmt: str, capture: bool) -> tuple[str, dict[str, int]]:
    """Exact regular expression of a layout such as 'd/M/yyyy', and its group numbers."""
    groups: dict[str, int] = {}
    out = []
    for token in re.findall(r"yyyy|MM|dd|M|d|[^A-Za-z]", fmt):
        if token == "yyyy":
            body = "[0-9]{4}"
        elif token in ("M", "d", "MM", "dd"):
            body = "[0-9]{1,2}"
        else:
            out.append(re.escape(token))
            continue
        if capture:
            groups[token[0]] = len(groups) + 1
            body = f"({body})"
        out.append(body)
    return "^" + "".join(out) + r"\z", groups


def shape_of(fmt: str) -> str:
    """Regular expression for the exact text shape of a layout such as 'd/M/yyyy'."""
    return _pattern(fmt, capture=False)[0]


def read_date(c: str | Column, fmt: str = ISO) -> Column:
    """Date in layout `fmt` after stripping spaces, or NULL when it does not read.

    The exact shape is checked with one regular expression; the text is then
    rearranged to year-month-day if needed and converted with Spark's native date
    cast, which rejects impossible days such as 2025-02-30.
    """
    s = strip(c)
    pattern, groups = _pattern(fmt, capture=True)
    if fmt == ISO:
        iso = s
    else:
        iso = F.regexp_replace(s, pattern, f"${groups['y']}-${groups['M']}-${groups['d']}")
    return F.when(s.rlike(shape_of(fmt)), iso.try_cast("date"))


def _checked(original: Column, parsed: Column, name: str, on_error: str) -> Column:
    if on_error == "null":
        return parsed
    if on_error != "raise":
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    message = F.concat(F.lit(f"unreadable date in {name}: '"), original, F.lit("'"))
    return F.when(original.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def to_date_checked(c: str, fmt: str = ISO, on_error: str = "raise") -> Column:
    """Read a date column; a non-null value that does not read raises or becomes NULL."""
    return _checked(col_of(c), read_date(c, fmt), c, on_error)


def read_production_date(c: str | Column) -> Column:
    """Production dates: values with '/' are day first, all others year first."""
    v = col_of(c)
    return F.when(v.contains("/"), read_date(v, DAY_FIRST_SLASH)).otherwise(read_date(v, ISO))


def to_production_date_checked(c: str, on_error: str = "raise") -> Column:
    return _checked(col_of(c), read_production_date(c), c, on_error)
