"""Explicit schemas and readers for the shop's raw tables.

Schemas are declared, never inferred, so no column is silently retyped, and a
reader raises an error if a file lacks a declared column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine columns of the shop's event log, in export order.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)
RAW_EVENT_COLUMNS = tuple(f.name for f in RAW_EVENT_SCHEMA.fields)

# Later deliveries: the delivery batch and arrival time, then the nine columns.
LATE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *RAW_EVENT_SCHEMA.fields,
    ]
)

# CSV export files, one row per physical line.
CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(source_dir: str, name: str) -> str:
    """Location of table `name` in a folder holding one Parquet file per table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A stream of table `name`, be it one Parquet file or a folder of them; files that are added later follow."""
    # a stream takes a single file only by a pattern; this one matches nothing but the table's own name
    return spark.readStream.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parque[t]")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    found = set(spark.read.parquet(path).columns)
    if missing := [name for name in schema.names if name not in found]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_shop_events(spark: SparkSession, path: str) -> DataFrame:
    """The main event log."""
    return _read(spark, path, RAW_EVENT_SCHEMA)


def read_late_events(spark: SparkSession, path: str) -> DataFrame:
    """Rows delivered after the main export, with their delivery batch."""
    return _read(spark, path, LATE_EVENT_SCHEMA)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of exported CSV files."""
    return _read(spark, path, CSV_LINE_SCHEMA)
