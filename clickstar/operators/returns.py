"""Returns and customer segments over sales rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.exprs import is_type, percent, top_n
from clickstar.operators.behavior import _half_up
from clickstar.operators.clean import CLEAN_SALES_SQL, sales_events
from clickstar.operators.star import PRODUCT_COLUMNS


def purchased_then_returned(sales: DataFrame) -> DataFrame:
    """Users who returned a product first bought on a strictly earlier day.

    Per user and product (a product, brand and price triple) the first
    purchase date and the first return date are conditional minimums of one
    aggregate, so no self-join of purchases with returns is needed.  A
    same-day return does not qualify, nor a product returned before it was
    first bought.
    """
    per_product = sales.groupBy("user_id", *PRODUCT_COLUMNS).agg(
        F.min(F.when(is_type("purchase"), F.col("event_date"))).alias("first_buy"),
        F.min(F.when(is_type("return"), F.col("event_date"))).alias("first_return"),
    )
    return (
        per_product.where(F.col("first_buy") < F.col("first_return"))
        .select(F.col("user_id").alias("r_id"))
        .distinct()
    )


def high_value_low_return(
    sales: DataFrame,
    min_total: Decimal | int | str = 1000,
    max_share: Decimal | float | str = "0.1",
    n: int = 10,
) -> DataFrame:
    """Big spenders who rarely return, ranked by spend.

    A user qualifies with purchase spend above `min_total` and either no
    returns or returns under `max_share` of purchases plus returns.  Both
    bounds are strict and tested exactly, in decimals, before rounding.
    """
    per_user = sales.groupBy("user_id").agg(
        F.sum(F.when(is_type("purchase"), F.col("price"))).cast("decimal(20,2)").alias("purchase_total"),
        F.count_if(is_type("purchase")).alias("purchase_count"),
        F.count_if(is_type("return")).alias("return_count"),
    )
    r, total = F.col("return_count"), F.col("purchase_count") + F.col("return_count")
    share_ok = (r == 0) | (r.cast("decimal(20,0)") < F.lit(Decimal(str(max_share))) * total.cast("decimal(20,0)"))
    qualified = per_user.where((F.col("purchase_total") > F.lit(Decimal(str(min_total)))) & share_ok)
    ranked = qualified.select(
        "user_id", "purchase_total", "purchase_count", "return_count", percent(r, total, 2).alias("return_rate")
    )
    return top_n(ranked, n, [F.col("purchase_total").desc(), F.col("user_id").asc()])


def returns_traced_to_purchases(clean: DataFrame) -> DataFrame:
    """Every return with the purchase it most likely reverses: the user's latest of that product until then.

    paid_price is that purchase's price (the highest, if several share the
    time), and days_kept counts calendar days.  Both and bought_at are NULL for
    a return without an earlier purchase.  Repeated returns keep their rows.

    Equal rows are counted before the window and written out after it, so that
    repeats of one sale take no room in its task.
    """
    item = ["user_id", "product_id"]
    sales = sales_events(clean).groupBy(*item, "event_time", "event_type", "price").agg(F.count(F.lit(1)).alias("copies"))
    # In the order of types a purchase comes before a return of the same time.
    until = Window.partitionBy(*item).orderBy("event_time", "event_type").rowsBetween(Window.unboundedPreceding, 0)
    bought = F.max(F.when(is_type("purchase"), F.struct("event_time", "price"))).over(until)
    traced = sales.withColumn("bought", bought).where(is_type("return"))
    return traced.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        *item,
        F.col("event_time").alias("returned_at"),
        F.col("price").alias("return_price"),
        F.col("bought.event_time").alias("bought_at"),
        F.col("bought.price").alias("paid_price"),
        F.date_diff(F.to_date("event_time"), F.to_date("bought.event_time")).alias("days_kept"),
    )


def category_return_share(sales: DataFrame) -> DataFrame:
    """Per category code: purchase rows, return rows, and returns per hundred purchases.

    Return counts alone favour big categories; the share shows where buyers
    send goods back most often.  NULL where a category has returns but no
    purchases.  Ordered by the share, highest first, then by code.
    """
    per_category = sales.groupBy("category_code").agg(
        F.count_if(is_type("purchase")).alias("purchases"),
        F.count_if(is_type("return")).alias("returns"),
    )
    return per_category.select(
        "category_code",
        "purchases",
        "returns",
        percent(F.col("returns"), F.col("purchases")).alias("return_pct"),
    ).orderBy(F.col("return_pct").desc_nulls_last(), F.col("category_code").asc())


PURCHASED_THEN_RETURNED_SQL = CLEAN_SALES_SQL + """
SELECT DISTINCT user_id AS r_id FROM (
  SELECT user_id, product_id, brand, price,
         min(event_date) FILTER (WHERE event_type = 'purchase') AS first_buy,
         min(event_date) FILTER (WHERE event_type = 'return') AS first_return
  FROM sales GROUP BY user_id, product_id, brand, price
) WHERE first_buy < first_return
"""

HIGH_VALUE_LOW_RETURN_SQL = CLEAN_SALES_SQL + f"""
SELECT user_id, CAST(purchase_total AS DECIMAL(20,2)) AS purchase_total,
       CAST(purchase_count AS BIGINT) AS purchase_count, CAST(return_count AS BIGINT) AS return_count,
       {_half_up("100 * return_count", "purchase_count + return_count", 2)} AS return_rate
FROM (
  SELECT user_id, sum(price) FILTER (WHERE event_type = 'purchase') AS purchase_total,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
         count(*) FILTER (WHERE event_type = 'return') AS return_count
  FROM sales GROUP BY user_id
)
WHERE purchase_total > 1000 AND (return_count = 0 OR 10 * return_count < purchase_count + return_count)
ORDER BY purchase_total DESC, user_id LIMIT 10
"""

RETURNS_TRACED_TO_PURCHASES_SQL = CLEAN_SALES_SQL + """
, timed AS (
  SELECT * FROM clean
  WHERE event_time IS NOT NULL AND price IS NOT NULL AND brand IS NOT NULL
    AND category_code IS NOT NULL AND user_session IS NOT NULL
), bought AS (
  SELECT user_id, product_id, event_time, max(price) AS price FROM timed WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT r.user_id, r.product_id, r.event_time AS returned_at, r.price AS return_price,
       b.event_time AS bought_at, b.price AS paid_price,
       CAST(CAST(r.event_time AS DATE) - CAST(b.event_time AS DATE) AS INT) AS days_kept
FROM (SELECT * FROM timed WHERE event_type = 'return') r
ASOF LEFT JOIN bought b ON r.user_id = b.user_id AND r.product_id = b.product_id AND r.event_time >= b.event_time
"""

CATEGORY_RETURN_SHARE_SQL = CLEAN_SALES_SQL + f"""
SELECT category_code, CAST(p AS BIGINT) AS purchases, CAST(r AS BIGINT) AS returns,
       {_half_up("100 * r", "p", 2)} AS return_pct
FROM (
  SELECT category_code, count(*) FILTER (WHERE event_type = 'purchase') AS p,
         count(*) FILTER (WHERE event_type = 'return') AS r
  FROM sales GROUP BY category_code
) ORDER BY return_pct DESC NULLS LAST, category_code
"""
