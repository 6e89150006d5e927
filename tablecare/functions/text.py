"""Text expressions: space stripping, identifier normalization and the comparison key.

Registers are compared ignoring case and accents while spaces stay significant, so
'Line 1', 'line 1' and 'Líne 1' are one value but 'Line 1 ' is another. Instead of an
ICU collation, which forces sort-based aggregation and cannot key streaming state,
the comparison key is a plain string: lower case with diacritics removed. It groups,
joins and deduplicates with hash-based operators and stays inside generated code.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Translation strings that remove diacritics from letters.

    Built by rule from Unicode decomposition: every precomposed letter of any
    script whose canonical decomposition is a letter followed by combining marks maps
    to that letter, and the combining diacritical marks themselves are deleted.
    """
    src: list[str] = []
    dst: list[str] = []
    for cp in range(0x00C0, 0xD800):
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        base = parts[0]
        if len(parts) > 1 and base.isalpha() and all(
            unicodedata.combining(m) for m in parts[1:]
        ):
            src.append(ch)
            dst.append(base.lower())
    marks = [chr(cp) for cp in range(0x0300, 0x0370)]
    return "".join(src) + "".join(marks), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()
_PY_TABLE = str.maketrans(ACCENTED[: len(UNACCENTED)], UNACCENTED, ACCENTED[len(UNACCENTED):])


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison key of a text column: lower case, accents removed, spaces kept.

    Plain ASCII text, where a character is one byte, skips the accent translation.
    """
    v = col_of(c)
    low = F.lower(v)
    return F.when(F.octet_length(v) == F.char_length(v), low).otherwise(F.translate(low, ACCENTED, UNACCENTED))


def fold_text(value: str | None) -> str | None:
    """The same key computed in Python, for literals such as alias lists."""
    if value is None:
        return None
    return value.lower().translate(_PY_TABLE)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(col_of(c))


def normalize_id(c: str | Column) -> Column:
    """Identifier form used to find repeats: spaces stripped, upper case."""
    return F.upper(strip(c))


def key_of(df_type, c: str | Column) -> Column:
    """Comparison key for a column of the given Spark type: folded text, else the value."""
    from pyspark.sql.types import StringType

    return fold(c) if isinstance(df_type, StringType) else col_of(c)
