"""Schemas, readers and writers of the four registers."""

from tablecare.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, REGISTERS
from tablecare.sources.tables import (
    load_typed_table,
    publish_tables,
    read_published,
    read_raw_csv,
    read_register,
    replace_table,
    scan_table,
    stage_table,
    work_dir,
    write_cleaned,
)

__all__ = [
    "CLEAN_SCHEMAS",
    "RAW_SCHEMAS",
    "REGISTERS",
    "load_typed_table",
    "publish_tables",
    "read_published",
    "read_raw_csv",
    "read_register",
    "replace_table",
    "scan_table",
    "stage_table",
    "work_dir",
    "write_cleaned",
]
