"""Sales below a product's usual price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.exprs import is_type, money_percent


def list_prices(clean: DataFrame, days: int = 30) -> DataFrame:
    """The most frequent price of each product in the `days` dates up to each date with a purchase: (product_id, event_date, list_price).

    Of equally frequent prices the highest counts.  Rows are first counted per
    product, date and price.  Dates are cut into bins of `days`, so a period
    touches two bins at most, and counts meet purchase dates in a join on product
    and bin.
    """
    dated = clean.where(F.col("event_time").isNotNull() & F.col("price").isNotNull())
    dated = dated.withColumn("event_date", F.to_date("event_time"))
    counts = dated.groupBy("product_id", F.col("event_date").alias("seen"), "price").agg(F.count(F.lit(1)).alias("rows"))
    bin_of = lambda day: F.floor(F.unix_date(day) / days)
    counts = counts.withColumn("bin", F.explode(F.array(bin_of("seen"), bin_of("seen") + 1)))
    wanted = dated.where(is_type("purchase")).select("product_id", "event_date").distinct().withColumn("bin", bin_of("event_date"))
    near = wanted.join(counts, ["product_id", "bin"]).where(
        (F.col("seen") <= F.col("event_date")) & (F.col("seen") > F.date_sub("event_date", days))
    )
    totals = near.groupBy("product_id", "event_date", "price").agg(F.sum("rows").alias("rows"))
    return totals.groupBy("product_id", "event_date").agg(F.max(F.struct("rows", "price")).price.alias("list_price"))


def sales_below_list_price(clean: DataFrame, days: int = 30) -> DataFrame:
    """Purchases below the product's list price on their date, each with the discount in percent."""
    buys = clean.where(is_type("purchase") & F.col("event_time").isNotNull() & F.col("price").isNotNull())
    buys = buys.select("user_id", "product_id", F.col("event_time").alias("bought_at"), "price", F.to_date("event_time").alias("event_date"))
    return buys.join(list_prices(clean, days), ["product_id", "event_date"]).where("price < list_price").select(
        "user_id", "product_id", "bought_at", "price", "list_price", money_percent(F.col("list_price") - F.col("price"), "list_price").alias("discount_pct")
    )


SALES_BELOW_LIST_PRICE_SQL = """
WITH r AS (
  SELECT *, CAST(event_time AS DATE) AS d FROM shop_events
  WHERE event_type IN ('view', 'cart', 'purchase', 'return')
    AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL
), counted AS (
  SELECT w.product_id, w.d, r.price, count(*) AS n
  FROM (SELECT DISTINCT product_id, d FROM r WHERE event_type = 'purchase') w
  JOIN r ON r.product_id = w.product_id AND r.d BETWEEN w.d - 29 AND w.d GROUP BY ALL
), listed AS (
  SELECT product_id, d, price AS list_price FROM counted
  QUALIFY row_number() OVER (PARTITION BY product_id, d ORDER BY n DESC, price DESC) = 1
)
SELECT user_id, product_id, event_time AS bought_at, price, list_price,
       floor((CAST(list_price - price AS DECIMAL(38,10)) * 10000) / nullif(list_price, 0) + 0.5)::DOUBLE / 100 AS discount_pct
FROM r JOIN listed USING (product_id, d) WHERE event_type = 'purchase' AND price < list_price
"""
