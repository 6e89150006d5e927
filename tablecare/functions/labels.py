"""Label standardization rules, one set per register; the sets must never be merged.

A rule maps a canonical label to its aliases. A value matches an alias after its
spaces are stripped, ignoring case and accents. Unmatched values keep their stripped
form, or become its upper case where the register asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecare.functions.text import col_of, fold, fold_text, strip

# Production line aliases: 'Ln' and 'LINE n' for lines 1 to 4.
PRODUCTION_LINE_ALIASES = {f"Line {n}": (f"L{n}", f"LINE {n}") for n in range(1, 5)}

# Downtime line aliases: 'L1', 'LINE1' and 'LINE 1' for line 1; only 'LINE n' for lines 2 to 4.
DOWNTIME_LINE_ALIASES = {
    "Line 1": ("L1", "LINE1", "LINE 1"),
    **{f"Line {n}": (f"LINE {n}",) for n in range(2, 5)},
}

# Complaint line aliases: only 'LINE n' for lines 1 to 4; other labels are upper-cased.
COMPLAINT_LINE_ALIASES = {f"Line {n}": (f"LINE {n}",) for n in range(1, 5)}

# Complaint categories: the three canonical severities; other values are upper-cased.
COMPLAINT_CATEGORY_ALIASES = {"High": ("HIGH",), "Mid": ("MID",), "Low": ("LOW",)}


def alias_map(aliases: dict[str, tuple[str, ...]]) -> Column:
    """Literal map from folded alias to canonical label."""
    pairs: list[Column] = []
    for label, names in aliases.items():
        for name in names:
            pairs += [F.lit(fold_text(name)), F.lit(label)]
    return F.create_map(*pairs)


def standardize(c: str | Column, aliases: dict[str, tuple[str, ...]], otherwise: str = "strip") -> Column:
    """Canonical label for a column under one rule set.

    `otherwise` is 'strip' (unmatched values keep their stripped form) or 'upper'
    (they become their stripped upper-case form). NULL stays NULL.
    """
    s = strip(col_of(c))
    fallback = {"strip": s, "upper": F.upper(s)}[otherwise]
    return F.coalesce(F.try_element_at(alias_map(aliases), fold(s)), fallback)


def production_line(c: str | Column = "line_number") -> Column:
    return standardize(c, PRODUCTION_LINE_ALIASES, "strip")


def downtime_line(c: str | Column = "line_number") -> Column:
    return standardize(c, DOWNTIME_LINE_ALIASES, "strip")


def complaint_line(c: str | Column = "line_number") -> Column:
    return standardize(c, COMPLAINT_LINE_ALIASES, "upper")


def complaint_category(c: str | Column = "complain_category") -> Column:
    return standardize(c, COMPLAINT_CATEGORY_ALIASES, "upper")


LINE_RULES = {
    "production_log": production_line,
    "downtime_register": downtime_line,
    "complain_register": complaint_line,
}
