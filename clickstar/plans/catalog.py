"""The published warehouse as named tables: a profile of every column, and views for SQL in any session."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators.star import Star
from clickstar.sources.store import TableStore, published

CATALOG = "warehouse_catalog"


def profile_columns(df: DataFrame, name: str) -> DataFrame:
    """One row per column of `df`: its place from 1, the table's rows, NULLs, and exact number of distinct values."""
    counts = [x for k, c in enumerate(df.columns) for x in (F.count(c).alias(f"filled_{k}"), F.count_distinct(c).alias(f"distinct_{k}"))]
    column = lambda k, c: F.struct(
        F.lit(c).alias("column_name"),
        F.lit(k + 1).alias("position"),
        "row_count",
        (F.col("row_count") - F.col(f"filled_{k}")).alias("null_count"),
        F.col(f"distinct_{k}").alias("distinct_values"),
    )
    profile = df.agg(F.count(F.lit(1)).alias("row_count"), *counts)
    return profile.select(F.lit(name).alias("table_name"), F.inline(F.array(*(column(k, c) for k, c in enumerate(df.columns)))))


def write_catalog(store: TableStore) -> DataFrame:
    """Profile the warehouse's tables in `store` and keep the result beside them."""
    return store.write(reduce(DataFrame.unionByName, (profile_columns(store.read(x), x) for x in Star.TABLES)), CATALOG)


def open_warehouse(spark: SparkSession) -> list[str]:
    """Register the last published warehouse's tables as views of this session, for SQL by their names; returns the names."""
    store = published(spark, "warehouse")
    for name in Star.TABLES:
        store.read(name).createOrReplaceTempView(name)
    return [*Star.TABLES]
