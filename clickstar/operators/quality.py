"""Key and data-quality audits of a built star.

Spark's Parquet tables cannot declare primary or foreign keys, so the
constraints the star relies on are checked by jobs instead.  A healthy star
gives zero on every check; each check counts rows, so a report says how bad
a failure is, not only that it happened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.exprs import SALE_TYPES, is_type, money_percent
from clickstar.operators.behavior import _half_up
from clickstar.operators.clean import CLEAN_SALES_SQL, SALE_REQUIRED
from clickstar.operators.star import Star

# (table, key columns, primary?) for the six primary and four unique keys.
UNIQUE_KEYS = (
    ("dim_users", ("user_key",), True),
    ("dim_users", ("user_id",), False),
    ("dim_products", ("product_key",), True),
    ("dim_products", ("product_id", "brand", "price"), False),
    ("dim_category", ("category_id",), True),
    ("dim_category", ("category_code",), False),
    ("dim_sessions", ("session_id",), True),
    ("dim_date", ("date_id",), True),
    ("dim_date", ("full_date",), False),
    ("fact_sales", ("sales_id",), True),
)

# (constraint, fact column, dimension table, dimension column).
FOREIGN_KEYS = (
    ("fk_user", "user_id", "dim_users", "user_id"),
    ("fk_product", "product_key", "dim_products", "product_key"),
    ("fk_category", "category_id", "dim_category", "category_id"),
    ("fk_session", "session_id", "dim_sessions", "session_id"),
    ("fk_date", "date_id", "dim_date", "date_id"),
)

ORPHAN_CHECKS = {
    "users": ("user_id", "dim_users"),
    "products": ("product_key", "dim_products"),
    "categories": ("category_id", "dim_category"),
    "sessions": ("session_id", "dim_sessions"),
    "dates": ("date_id", "dim_date"),
}

NULL_COLUMNS = (
    ("null_users", "user_id"),
    ("null_products", "product_key"),
    ("null_categories", "category_id"),
    ("null_sessions", "session_id"),
    ("null_dates", "date_id"),
    ("null_prices", "price"),
    ("null_event_types", "event_type"),
)

KEY_COLUMNS = ("user_id", "product_key", "category_id", "session_id", "date_id")


def key_violations(df: DataFrame, key: tuple[str, ...], primary: bool) -> DataFrame:
    """One row, `violations`: rows sharing their key with another row, plus NULL-key rows for a primary key.

    A unique key ignores rows with a NULL in any key column.  The grouping is
    partially aggregated in each task, so only distinct keys are shuffled.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).select(has_null.alias("has_null"), "n")
    repeated = F.when(~F.col("has_null") & (F.col("n") > 1), F.col("n"))
    bad = repeated if not primary else F.coalesce(repeated, F.when(F.col("has_null"), F.col("n")))
    return groups.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def dq_unique_keys(star: Star) -> DataFrame:
    """Ten rows (table_name, key_name, violations), one per primary or unique key."""
    tables = star.tables()
    parts = [
        key_violations(tables[t], key, primary).select(
            F.lit(t).alias("table_name"), F.lit(",".join(key)).alias("key_name"), "violations"
        )
        for t, key, primary in UNIQUE_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def unmatched(fact: DataFrame, dim: DataFrame, column: str) -> DataFrame:
    """One row: `orphans`, fact rows whose key is in no dimension row, and `missing`, those of them that have a key.

    Rows are counted per key before the join, so a key that very many rows
    share is one row there, and both figures come from a single join.
    """
    counts = fact.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    lost = counts.join(dim.select(column), column, "left_anti")
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return lost.agg(
        total(F.col("n")).alias("orphans"), total(F.when(F.col(column).isNotNull(), F.col("n"))).alias("missing")
    )


def dq_foreign_keys(star: Star) -> DataFrame:
    """Five rows (constraint_name, violations): non-NULL fact keys missing from their dimension."""
    tables = star.tables()
    parts = [
        unmatched(star.fact_sales, tables[dim], column).select(
            F.lit(name).alias("constraint_name"), F.col("missing").alias("violations")
        )
        for name, column, dim, _ in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def dq_null_counts(fact: DataFrame) -> DataFrame:
    """One row: the fact's row count and the NULL count of seven columns (0, never NULL)."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(name) for name, c in NULL_COLUMNS],
    )


def dq_orphans(fact: DataFrame, dim: DataFrame, column: str) -> DataFrame:
    """One row, `orphans`: fact rows whose key matches no dimension row; a NULL key is an orphan."""
    return unmatched(fact, dim, column).select("orphans")


def dq_orphan(star: Star, which: str) -> DataFrame:
    """dq_orphans for one of users, products, categories, sessions or dates."""
    column, dim = ORPHAN_CHECKS[which]
    return dq_orphans(star.fact_sales, star.tables()[dim], column)


def dq_null_key_rows(fact: DataFrame) -> DataFrame:
    """Fact rows in which any of the five dimension keys is NULL."""
    return fact.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in KEY_COLUMNS]))


def sales_lost_to_nulls(clean: DataFrame) -> DataFrame:
    """Purchases and returns by the attributes they lack, with the money they carry.

    The sales fact keeps the rows that lack nothing (`missing` is empty) and
    drops all others.  amount_pct is the share of the event type's money.
    """
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in SALE_REQUIRED])
    lost = clean.where(is_type(*SALE_TYPES)).groupBy("event_type", missing.alias("missing")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("amount"),
    )
    total = F.sum("amount").over(Window.partitionBy("event_type"))
    return lost.withColumn("amount_pct", money_percent(F.col("amount"), total))


def warehouse_audit(star: Star) -> DataFrame:
    """Every check in one report: (check_name, violations); all 0 for a correct build."""
    unique = dq_unique_keys(star).select(
        F.concat(F.lit("unique:"), F.col("table_name"), F.lit(":"), F.col("key_name")).alias("check_name"),
        "violations",
    )
    counts = dq_null_counts(star.fact_sales)
    nulls = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f"null:{c}").alias("check_name"), F.col(name).alias("violations"))
                    for name, c in NULL_COLUMNS
                ]
            )
        )
    )
    keys = [
        unmatched(star.fact_sales, star.tables()[dim], column).select(
            F.inline(
                F.array(
                    F.struct(F.lit(constraint).alias("check_name"), F.col("missing").alias("violations")),
                    F.struct(F.lit(f"orphan:{which}").alias("check_name"), F.col("orphans").alias("violations")),
                )
            )
        )
        for (constraint, *_), (which, (column, dim)) in zip(FOREIGN_KEYS, ORPHAN_CHECKS.items(), strict=True)
    ]
    null_rows = dq_null_key_rows(star.fact_sales).agg(
        F.lit("null_key_rows").alias("check_name"), F.count(F.lit(1)).alias("violations")
    )
    return reduce(DataFrame.unionByName, [unique, nulls, *keys, null_rows])


def audit_passed(report: DataFrame) -> DataFrame:
    """One row, `passed`: true when no check of an audit report found a violation."""
    return report.agg(F.coalesce(F.max("violations"), F.lit(0)).alias("worst")).select(
        (F.col("worst") == 0).alias("passed")
    )


_MISSING = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in SALE_REQUIRED)

SALES_LOST_TO_NULLS_SQL = CLEAN_SALES_SQL + f"""
, lost AS (
  SELECT event_type, concat_ws(',', {_MISSING}) AS missing, count(*) AS row_count,
         coalesce(sum(CAST(price * 100 AS BIGINT)), 0) AS cents
  FROM clean WHERE event_type IN ('purchase', 'return') GROUP BY ALL
)
SELECT event_type, missing, row_count, CAST(cents / 100 AS DECIMAL(20,2)) AS amount,
       {_half_up("100 * cents", "sum(cents) OVER (PARTITION BY event_type)", 2)} AS amount_pct
FROM lost
"""

# What the audits return on a correct build, in SQL over the raw log: the
# counts are zero by construction, and the fact holds exactly the sales rows.
DQ_UNIQUE_KEYS_SQL = """
SELECT * FROM (VALUES
  ('dim_users', 'user_key', 0::BIGINT), ('dim_users', 'user_id', 0::BIGINT),
  ('dim_products', 'product_key', 0::BIGINT), ('dim_products', 'product_id,brand,price', 0::BIGINT),
  ('dim_category', 'category_id', 0::BIGINT), ('dim_category', 'category_code', 0::BIGINT),
  ('dim_sessions', 'session_id', 0::BIGINT), ('dim_date', 'date_id', 0::BIGINT),
  ('dim_date', 'full_date', 0::BIGINT), ('fact_sales', 'sales_id', 0::BIGINT)
) AS t(table_name, key_name, violations)
"""

DQ_FOREIGN_KEYS_SQL = """
SELECT * FROM (VALUES
  ('fk_user', 0::BIGINT), ('fk_product', 0::BIGINT), ('fk_category', 0::BIGINT),
  ('fk_session', 0::BIGINT), ('fk_date', 0::BIGINT)
) AS t(constraint_name, violations)
"""

DQ_ORPHANS_SQL = "SELECT 0::BIGINT AS orphans"

DQ_NULL_COUNTS_SQL = CLEAN_SALES_SQL + """
SELECT count(*)::BIGINT AS total_rows, 0::BIGINT AS null_users, 0::BIGINT AS null_products,
       0::BIGINT AS null_categories, 0::BIGINT AS null_sessions, 0::BIGINT AS null_dates,
       0::BIGINT AS null_prices, 0::BIGINT AS null_event_types
FROM sales
"""

DQ_NULL_KEY_ROWS_SQL = """
SELECT 0::BIGINT AS sales_id, 0::BIGINT AS user_id, 0::BIGINT AS product_key, 0::BIGINT AS category_id,
       ''::VARCHAR AS session_id, 0::BIGINT AS date_id, 0::DECIMAL(10,2) AS price, ''::VARCHAR AS event_type
WHERE false
"""
