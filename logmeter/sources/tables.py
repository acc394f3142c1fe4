"""Input tables with explicit schemas.

Every table is read with the schema below instead of an inferred one, so a
file with an unexpected column type fails at the scan and not deep inside a
job. Column pruning and filter push-down still apply: Catalyst reads only the
columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType()
MONEY = DecimalType(24, 4)

LOG_LINES = _schema(("file_name", S), ("line_number", L), ("line", S))

SCHEMAS: dict[str, StructType] = {
    "log_lines": LOG_LINES,
    "services": _schema(("service_id", L), ("name", S), ("prefix", S), ("description", S),
                        ("color", I), ("create_time", T)),
    "service_config": _schema(("position", I), ("name", S), ("prefix", S), ("description", S),
                              ("color_hex", S)),
    "users": _schema(("user_id", L), ("email", S), ("first_name", S), ("last_name", S),
                     ("organization", S), ("note", S), ("is_admin", B), ("is_verified", B),
                     ("is_active", B), ("is_paying", B), ("create_time", T), ("update_time", T)),
    "endpoints": _schema(("endpoint_id", L), ("user_id", L), ("name", S), ("ip", S),
                         ("is_verified", B), ("is_active", B), ("start_date", T),
                         ("create_time", T)),
    "tokens": _schema(("token_id", L), ("user_id", L), ("name", S), ("token", S),
                      ("start_date", T), ("end_date", T), ("create_time", T)),
    "pricing": _schema(("pricing_id", L), ("service_id", L), ("user_id", L), ("unit", I),
                       ("price", MONEY), ("valid_from", T), ("valid_till", T)),
    "price_changes": _schema(("change_id", L), ("service_id", L), ("user_id", L),
                             ("change_from", T), ("unit", I), ("price", MONEY),
                             ("requested_at", T)),
    "user_updates": _schema(("update_id", L), ("user_id", L), ("email", S), ("first_name", S),
                            ("last_name", S), ("organization", S), ("note", S),
                            ("is_paying", B), ("changed_at", T)),
    "user_logs": _schema(("user_log_id", L), ("user_id", L), ("action", S), ("create_time", T)),
    "import_manifest": _schema(("file_name", S), ("first_line_checksum", S),
                               ("last_read_line_checksum", S), ("lines_read", L),
                               ("lines_valid", L), ("first_time", T), ("last_time", T),
                               ("tail", B)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)


def load_dimension(spark: SparkSession, tables_dir: str, name: str, **keys) -> DataFrame:
    """Read a dimension table and keep the rows whose columns equal ``keys``,
    e.g. ``load_dimension(spark, d, "endpoints", user_id=7)`` lists a user's
    endpoints. The filters reach the Parquet scan."""
    from pyspark.sql import functions as F
    df = read_table(spark, tables_dir, name)
    for col, value in keys.items():
        df = df.where(F.col(col).isNull() if value is None else F.col(col) == value)
    return df
