"""Column expressions shared by all operators: text keys, date reading and label rules."""

from tablecare.functions.dates import read_date, to_date_checked, read_production_date
from tablecare.functions.labels import (
    COMPLAINT_CATEGORY_ALIASES,
    COMPLAINT_LINE_ALIASES,
    DOWNTIME_LINE_ALIASES,
    PRODUCTION_LINE_ALIASES,
    standardize,
)
from tablecare.functions.text import fold, fold_text, normalize_id, strip

__all__ = [
    "COMPLAINT_CATEGORY_ALIASES",
    "COMPLAINT_LINE_ALIASES",
    "DOWNTIME_LINE_ALIASES",
    "PRODUCTION_LINE_ALIASES",
    "fold",
    "fold_text",
    "normalize_id",
    "read_date",
    "read_production_date",
    "standardize",
    "strip",
    "to_date_checked",
]
