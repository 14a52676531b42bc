"""Building, storing, auditing and re-reading the star.

`build_warehouse` stores the clean log first and builds every dimension and
the fact from the stored copy, so each of the six readers is a pruned
Parquet scan instead of a recomputation of the cleaning.  Every table is
written with overwrite, so re-running replaces earlier tables of the same
names; keys are a function of the data alone, so a re-run gives the same
keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators.quality import audit_passed, warehouse_audit
from clickstar.operators.star import (
    Star,
    dim_category,
    dim_date,
    dim_products,
    dim_sessions,
    dim_users,
    fact_table,
    resolve_sales,
)
from clickstar.sources.store import TableStore, input_version, spread


def build_warehouse(clean: DataFrame, store: TableStore) -> Star:
    """Store the clean log, build the star from it, store every table; returns the stored star.

    Dimensions are stored before the fact is built, so the fact's joins read
    stored keys instead of recomputing them.
    """
    stored_clean = store.write(spread(clean), "clean_events")
    products = store.write(dim_products(stored_clean), "dim_products")
    categories = store.write(dim_category(stored_clean), "dim_category")
    dates = store.write(dim_date(stored_clean), "dim_date")
    fact = fact_table(resolve_sales(stored_clean, products, categories, dates))
    return Star(
        clean_events=stored_clean,
        dim_users=store.write(dim_users(stored_clean), "dim_users"),
        dim_products=products,
        dim_category=categories,
        dim_sessions=store.write(dim_sessions(stored_clean), "dim_sessions"),
        dim_date=dates,
        fact_sales=store.write(fact, "fact_sales"),
    )


def read_warehouse(store: TableStore) -> Star:
    """The star as stored by `build_warehouse`."""
    return Star(**{name: store.read(name) for name in Star.TABLES})


def row_counts(store: TableStore, names: list[str] | tuple[str, ...]) -> DataFrame:
    """(table_name, row_count) for stored tables, one row each."""
    parts = [
        store.read(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def same_rows(written: DataFrame, read: DataFrame) -> DataFrame:
    """One row: rows_written, rows_read, and whether the two hold the same multiset of rows.

    Each side adds up two independent 64-bit hashes of its rows, in which NULLs
    and their places count; the sides match when their row counts and both sums
    are equal.  Tables that differ pass with a chance of about 2 to the power of
    -128.  No row is shuffled or reaches the driver.  Column names and types must
    match as well (Parquet reads every column back as nullable, so nullability is
    not compared).
    """
    cols = written.columns
    if cols != read.columns:
        count = lambda df: df.agg(F.count(F.lit(1))).scalar()
        return written.sparkSession.range(1).select(
            count(written).alias("rows_written"), count(read).alias("rows_read"), F.lit(False).alias("same")
        )
    same_schema = [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in read.schema]
    row = [*cols, *(F.col(c).isNull() for c in cols)]
    hashes = {name: F.xxhash64(F.lit(name), *row).cast("decimal(38,0)") for name in ("first", "second")}
    side = lambda df, sign: df.select(F.lit(sign).alias("sign"), *((sign * value).alias(name) for name, value in hashes.items()))
    balanced = lambda name: F.coalesce(F.sum(name), F.lit(0)) == 0
    rows = lambda sign: F.count_if(F.col("sign") == sign)
    return side(written, 1).unionByName(side(read, -1)).agg(
        rows(1).alias("rows_written"),
        rows(-1).alias("rows_read"),
        ((rows(1) == rows(-1)) & balanced("first") & balanced("second") & F.lit(same_schema)).alias("same"),
    )


def star_roundtrip(star: Star, store: TableStore) -> DataFrame:
    """Store each table of `star`, read it back, and compare: (table_name, rows_written, rows_read, same)."""
    parts = []
    for name, df in star.tables().items():
        back = store.write(df, name)
        parts.append(same_rows(df, back).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


class AuditFailed(RuntimeError):
    """Raised by `run_audit(strict=True)` when a check finds a violation."""


def run_audit(star: Star, store: TableStore, strict: bool = False) -> DataFrame:
    """Run every check, store the report and its pass flag, and return the report.

    The stored `audit_status` table holds one row, `passed`; a run with any
    violation above 0 is flagged failed there, and raises with `strict`.
    """
    report = store.write(warehouse_audit(star), "audit_report")
    status = store.write(audit_passed(report), "audit_status")
    if strict and not status.first()["passed"]:
        raise AuditFailed(f"warehouse audit found violations; see {store.path('audit_report')}")
    return report


_STARS: dict[tuple[str, str], Star] = {}


def shared_star(spark: SparkSession, log_path: str, clean: DataFrame, store_for) -> Star:
    """The star of the log at `log_path`, built once per Spark application and reused until the log changes.

    Audits and other star readers in one application share the stored build
    instead of rebuilding it each time.
    """
    key = (spark.sparkContext.applicationId, input_version(spark, log_path))
    if key not in _STARS:
        _STARS[key] = build_warehouse(clean, store_for())
    return _STARS[key]


# Row counts of a correct build, in SQL over the raw log.
WAREHOUSE_BUILD_SQL = """
WITH clean AS (
  SELECT * FROM shop_events
  WHERE event_type IN ('view', 'cart', 'purchase', 'return')
    AND user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT 'clean_events' AS table_name, count(*)::BIGINT AS row_count FROM clean
UNION ALL SELECT 'dim_users', count(DISTINCT user_id) FROM clean
UNION ALL SELECT 'dim_products', count(*) FROM (SELECT DISTINCT product_id, brand, price FROM clean)
UNION ALL SELECT 'dim_category', count(*) FROM (SELECT DISTINCT category_code FROM clean)
UNION ALL SELECT 'dim_sessions', count(DISTINCT user_session) FROM clean
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT CAST(event_time AS DATE) FROM clean)
UNION ALL SELECT 'fact_sales', count(*) FROM clean
  WHERE event_type IN ('purchase', 'return') AND event_time IS NOT NULL AND price IS NOT NULL
    AND brand IS NOT NULL AND category_code IS NOT NULL AND user_session IS NOT NULL
"""
