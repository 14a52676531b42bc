"""Cleaning the raw log, and the sales rows the questions read.

A clean row has one of the four known event types, compared exactly, and
both a user and a product.  Nothing else is changed: times, brands,
categories, prices and sessions may still be NULL, and exact repeats stay.

Sales are the clean purchases and returns whose time, price, brand, category
code and session are all present: exactly the rows that survive the sales
fact's joins to its dimensions, so questions over sales can run on the clean
log's natural columns without building surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.exprs import EVENT_TYPES, SALE_TYPES
from clickstar.sources.tables import RAW_EVENT_COLUMNS

# Columns a sales row must have; a NULL in any of them drops the row from the fact.
SALE_REQUIRED = ("event_time", "price", "brand", "category_code", "user_session")


def valid_event() -> Column:
    """The cleaning rule as a predicate: a known event type, a user and a product."""
    return F.col("event_type").isin(*EVENT_TYPES) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()


def clean_events(raw: DataFrame) -> DataFrame:
    """Valid events, all nine columns kept unchanged.

    The predicate is a plain IN and two IS NOT NULL tests, which Spark pushes
    into the Parquet scan.
    """
    return raw.select(*RAW_EVENT_COLUMNS).where(valid_event())


def clean_events_strict(raw: DataFrame, dedupe: bool = True, drop_nulls: bool = True) -> DataFrame:
    """Clean rows, optionally without any NULL column and without exact repeats.

    Deduplication is one hash aggregate on all nine columns; Spark removes
    repeats inside each task before the shuffle, so a burst of copies costs
    one row per task.
    """
    rows = clean_events(raw)
    if drop_nulls:
        rows = rows.dropna(how="any")
    if dedupe:
        rows = rows.dropDuplicates(list(RAW_EVENT_COLUMNS))
    return rows


def is_sale(event_types: tuple[str, ...] = SALE_TYPES) -> Column:
    """True for a row of `event_types` with time, price, brand, category code and session present."""
    cond = F.col("event_type").isin(*event_types)
    for c in SALE_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def sales_events(clean: DataFrame, event_types: tuple[str, ...] = SALE_TYPES) -> DataFrame:
    """Clean rows of `event_types` with time, price, brand, category code and session present."""
    return clean.where(is_sale(event_types))


def sales_frame(clean: DataFrame) -> DataFrame:
    """Sales rows with the columns the questions read, event time reduced to its date.

    Columns: user_id, product_id, brand, price, category_code, session_id,
    event_date, event_type.
    """
    return sales_events(clean).select(
        "user_id",
        "product_id",
        "brand",
        "price",
        "category_code",
        F.col("user_session").alias("session_id"),
        F.to_date("event_time").alias("event_date"),
        "event_type",
    )


# The cleaning and sales rules in SQL, the common start of the reference
# queries that tests run on DuckDB over the same tables.
CLEAN_SALES_SQL = """
WITH clean AS (
  SELECT * FROM shop_events
  WHERE event_type IN ('view', 'cart', 'purchase', 'return')
    AND user_id IS NOT NULL AND product_id IS NOT NULL
), sales AS (
  SELECT user_id, product_id, brand, price, category_code, user_session AS session_id,
         CAST(event_time AS DATE) AS event_date, event_type,
         CAST(price * 100 AS BIGINT) AS cents
  FROM clean
  WHERE event_type IN ('purchase', 'return')
    AND event_time IS NOT NULL AND price IS NOT NULL AND brand IS NOT NULL
    AND category_code IS NOT NULL AND user_session IS NOT NULL
), buys AS (
  SELECT * FROM sales WHERE event_type = 'purchase'
), rets AS (
  SELECT * FROM sales WHERE event_type = 'return'
)
"""

CLEAN_EVENTS_SQL = CLEAN_SALES_SQL + "SELECT * FROM clean"

CLEAN_EVENTS_STRICT_SQL = CLEAN_SALES_SQL + """
SELECT DISTINCT * FROM clean
WHERE event_time IS NOT NULL AND category_id IS NOT NULL AND category_code IS NOT NULL
  AND brand IS NOT NULL AND price IS NOT NULL AND user_session IS NOT NULL
"""
