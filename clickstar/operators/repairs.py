"""Sales with missing attributes, filled in from the rest of the log.

The sales fact drops a sale that lacks its brand, category code or price, and
the money with it.  The same product usually shows them elsewhere in the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.exprs import SALE_TYPES, is_type
from clickstar.operators.clean import CLEAN_SALES_SQL, SALE_REQUIRED, is_sale
from clickstar.sources.tables import RAW_EVENT_COLUMNS


def _damaged() -> Column:
    """True for a purchase or return without a brand, category code or price."""
    return is_type(*SALE_TYPES) & (F.col("brand").isNull() | F.col("category_code").isNull() | F.col("price").isNull())


def _most_frequent(clean: DataFrame, by: str, value: str, name: str) -> DataFrame:
    """The most frequent `value` for each `by`, as `name`; of equally frequent ones the first in binary order."""
    counts = clean.where(F.col(by).isNotNull() & F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(by).agg(F.min(F.struct(-F.col("n"), value))[value].alias(name))


def _prices_at(clean: DataFrame, sales: DataFrame) -> DataFrame:
    """The price in force at each (product_id, event_time) of `sales` that lacks one, as price_then.

    That is the last price seen until then, or the product's first one if there
    is none so early.  Only the products in question are read.  Their prices are
    sorted within a day, and then one row per day, so that a product with a third of
    all events is not sorted in one task.
    """
    asked = sales.where("price is null and event_time is not null").select("product_id", "event_time").distinct()
    priced = clean.where("price is not null and event_time is not null").join(asked.select("product_id").distinct(), "product_id", "left_semi")
    points = priced.select("product_id", "event_time", "price", F.lit(False).alias("asked")).unionByName(
        asked.withColumns({"price": F.lit(None).cast("decimal(10,2)"), "asked": F.lit(True)})
    )
    times = points.groupBy("product_id", F.to_date("event_time").alias("day"), "event_time").agg(
        F.max("price").alias("price"), F.bool_or("asked").alias("asked")
    )
    so_far = Window.partitionBy("product_id", "day").orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)
    at_time = times.withColumn("same_day", F.last("price", ignorenulls=True).over(so_far)).where("asked")

    seen = F.when(F.col("price").isNotNull(), F.struct("event_time", "price"))
    days = times.groupBy("product_id", "day").agg(F.min(seen).alias("first"), F.max(seen).alias("last"))
    before = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "product_id",
        "day",
        F.last("last", ignorenulls=True).over(before)["price"].alias("earlier_day"),
        F.min("first").over(Window.partitionBy("product_id"))["price"].alias("first_ever"),
    )
    price = F.coalesce("same_day", "earlier_day", "first_ever").alias("price_then")
    return at_time.join(days, ["product_id", "day"]).select("product_id", "event_time", price)


def repaired_sales(clean: DataFrame) -> DataFrame:
    """Purchases and returns that lack a brand, category code or price, with what the log knows of them.

    Returns the log's columns and in_fact, whether the row now has all that the
    sales fact needs.  A brand or category code is the product's most frequent one; a
    product without a category code takes that of the log's own category id.  A
    price is the one in force at the time of the sale.  Rows repeat as in the
    log, values that are there stay, and what nothing tells stays NULL.
    """
    sales = clean.where(_damaged())
    fills = {
        "product_brand": ("product_id", "brand"),
        "product_code": ("product_id", "category_code"),
        "group_code": ("category_id", "category_code"),
    }
    found = sales
    for name, (by, value) in fills.items():
        found = found.join(_most_frequent(clean, by, value, name), by, "left")
    found = found.join(_prices_at(clean, sales), ["product_id", "event_time"], "left").withColumns(
        {
            "brand": F.coalesce("brand", "product_brand"),
            "category_code": F.coalesce("category_code", "product_code", "group_code"),
            "price": F.coalesce("price", "price_then"),
        }
    )
    return found.select(*RAW_EVENT_COLUMNS, is_sale().alias("in_fact"))


def repaired_log(clean: DataFrame, repaired: DataFrame) -> DataFrame:
    """The clean log with the rows of `repaired_sales` in place of those that they repair."""
    return clean.where(~F.coalesce(_damaged(), F.lit(False))).unionByName(repaired.select(*RAW_EVENT_COLUMNS))


_MODE = """
  SELECT {by}, {value} FROM clean WHERE {by} IS NOT NULL AND {value} IS NOT NULL GROUP BY {by}, {value}
  QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY count(*) DESC, {value}) = 1
"""

REPAIRED_SALES_SQL = CLEAN_SALES_SQL + f"""
, brands AS ({_MODE.format(by="product_id", value="brand")})
, codes AS ({_MODE.format(by="product_id", value="category_code")})
, group_codes AS ({_MODE.format(by="category_id", value="category_code")})
, priced AS (
  SELECT product_id, event_time, max(price) AS price FROM clean
  WHERE price IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), filled AS (
  SELECT c.event_time, c.event_type, c.product_id, c.user_id, c.user_session,
         coalesce(c.brand, b.brand) AS brand,
         coalesce(c.category_code, k.category_code, g.category_code) AS category_code,
         CASE WHEN c.price IS NOT NULL OR c.event_time IS NULL THEN c.price ELSE coalesce(
           (SELECT arg_max(p.price, p.event_time) FROM priced p WHERE p.product_id = c.product_id AND p.event_time <= c.event_time),
           (SELECT arg_min(p.price, p.event_time) FROM priced p WHERE p.product_id = c.product_id AND p.event_time > c.event_time)
         ) END AS price
  FROM clean c LEFT JOIN brands b ON b.product_id = c.product_id LEFT JOIN codes k ON k.product_id = c.product_id
       LEFT JOIN group_codes g ON g.category_id = c.category_id
  WHERE c.event_type IN ('purchase', 'return') AND (c.brand IS NULL OR c.category_code IS NULL OR c.price IS NULL)
)
SELECT *, {" AND ".join(f"{c} IS NOT NULL" for c in SALE_REQUIRED)} AS in_fact FROM filled
"""
