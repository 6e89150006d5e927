"""Raw and cleaned schemas of the four registers.

Raw registers keep dates as text so that audits can see their layout; every column
is nullable and no column is a key.
"""

from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, D, DT = StringType(), IntegerType(), DoubleType(), DateType()

PRODUCTION_RAW = _schema(
    ("date", S), ("line_number", S), ("shift", S), ("product_id", I), ("product_name", S),
    ("production_volume", D),
)
DOWNTIME_RAW = _schema(
    ("date", S), ("downtime_id", S), ("line_number", S), ("shift", S), ("reason", S),
    ("duration_minutes", I),
)
HOLD_RAW = _schema(
    ("hold_id", S), ("hold_category", I), ("name", S), ("hold_date", S), ("production_date", S),
    ("product_id", I), ("product_name", S), ("hold_qty", D), ("hold_reason", S),
    ("hold_close_date", S), ("hold_duration_days", I),
)
COMPLAIN_RAW = _schema(
    ("complain_id", S), ("complained_date", S), ("production_date", S), ("complain_category", S),
    ("product_id", I), ("product_name", S), ("line_number", S), ("complain_reason", S),
)

PRODUCTION_CLEAN = _schema(
    ("date", DT), ("line_number", S), ("shift", S), ("product_id", I), ("product_name", S),
    ("production_volume", D),
)
DOWNTIME_CLEAN = _schema(
    ("date", DT), ("downtime_id", S), ("line_number", S), ("shift", S), ("reason", S),
    ("duration_minutes", I),
)
HOLD_CLEAN = _schema(
    ("hold_id", S), ("hold_category", I), ("name", S), ("hold_date", S), ("production_date", DT),
    ("product_id", I), ("product_name", S), ("hold_qty", D), ("hold_reason", S),
    ("hold_close_date", DT), ("hold_duration_days", I), ("hold_date_validation", S),
)
COMPLAIN_CLEAN = _schema(
    ("complain_id", S), ("complained_date", DT), ("production_date", DT), ("complain_category", S),
    ("product_id", I), ("product_name", S), ("line_number", S), ("complain_reason", S),
)

REGISTERS = ("production_log", "downtime_register", "hold_register", "complain_register")

RAW_SCHEMAS = {
    "production_log": PRODUCTION_RAW,
    "downtime_register": DOWNTIME_RAW,
    "hold_register": HOLD_RAW,
    "complain_register": COMPLAIN_RAW,
}
CLEAN_SCHEMAS = {
    "production_log": PRODUCTION_CLEAN,
    "downtime_register": DOWNTIME_CLEAN,
    "hold_register": HOLD_CLEAN,
    "complain_register": COMPLAIN_CLEAN,
}
