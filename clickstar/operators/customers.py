"""Lists for the people who write to customers: carts left behind, and how valuable each buyer is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.exprs import is_type
from clickstar.operators.clean import CLEAN_SALES_SQL
from clickstar.operators.keys import with_surrogate_key
from clickstar.sources.store import materialize


def abandoned_carts(clean: DataFrame) -> DataFrame:
    """Products put in a cart and not bought in that session, one row per user, session and product.

    carted_at is the last time the product was put in the cart, price its price
    then (the highest, if several rows share the time), and bought_later_at the
    user's first purchase of the product after that in any session, or NULL.
    Rows without a time or a session don't count.
    """
    item = ["user_id", "product_id"]
    timed = clean.where(F.col("event_time").isNotNull() & F.col("user_session").isNotNull())
    seen = timed.where(is_type("cart") | is_type("purchase")).groupBy(*item, "user_session").agg(
        F.max(F.when(is_type("cart"), F.struct("event_time", "price"))).alias("carted"),
        F.bool_or(is_type("purchase")).alias("bought"),
    )
    left = seen.where(F.col("carted").isNotNull() & ~F.col("bought"))
    carts = left.select(*item, "user_session", F.col("carted.event_time").alias("at"), "carted.price", F.lit(False).alias("buys"))
    buys = timed.where(is_type("purchase")).select(*item, F.col("event_time").alias("at")).distinct()
    buys = buys.withColumn("buys", F.lit(True))
    # Backwards in time the last purchase met is the next one; a cart comes before a purchase of the same time.
    backwards = Window.partitionBy(*item).orderBy(F.col("at").desc(), "buys").rowsBetween(Window.unboundedPreceding, 0)
    both = carts.unionByName(buys, allowMissingColumns=True)
    both = both.withColumn("bought_later_at", F.min(F.when(F.col("buys"), F.col("at"))).over(backwards))
    return both.where(~F.col("buys")).select(
        "user_id", "user_session", "product_id", F.col("at").alias("carted_at"), "price", "bought_later_at"
    )


def customer_rfm_scores(sales: DataFrame) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and for how much they bought.

    A score is 1 plus the whole part of 5 * w / n, where w of the n buyers are
    strictly worse, so buyers with equal values score the same.
    """
    buyers = sales.where(is_type("purchase")).groupBy("user_id").agg(
        F.max("event_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("price").cast("decimal(20,2)").alias("spend"),
    )
    scored = buyers = materialize(buyers, "buyers")
    total = buyers.agg(F.count(F.lit(1))).scalar()
    for value, score in (("last_purchase", "recency_score"), ("purchases", "frequency_score"), ("spend", "spend_score")):
        # With the user in the order, buyers who share a value still spread over tasks.
        placed = with_surrogate_key(buyers.select(value, "user_id"), [value, "user_id"], "place", f"by-{value}")
        worse = placed.groupBy(value).agg((F.min("place") - 1).alias("worse"))
        scored = scored.join(worse, value).withColumn(score, (F.floor(5 * F.col("worse") / total) + 1).cast("int")).drop("worse")
    return scored.select(
        "user_id",
        "last_purchase",
        F.date_diff(buyers.agg(F.max("last_purchase")).scalar(), "last_purchase").alias("recency_days"),
        "purchases",
        "spend",
        "recency_score",
        "frequency_score",
        "spend_score",
    )


ABANDONED_CARTS_SQL = CLEAN_SALES_SQL + """
, timed AS (
  SELECT * FROM clean WHERE event_time IS NOT NULL AND user_session IS NOT NULL
), carts AS (
  SELECT user_id, user_session, product_id, max(event_time) FILTER (WHERE event_type = 'cart') AS carted_at
  FROM timed GROUP BY ALL
  HAVING count(*) FILTER (WHERE event_type = 'cart') > 0 AND count(*) FILTER (WHERE event_type = 'purchase') = 0
), prices AS (
  SELECT user_id, user_session, product_id, event_time, max(price) AS price
  FROM timed WHERE event_type = 'cart' GROUP BY ALL
)
SELECT c.user_id, c.user_session, c.product_id, c.carted_at, any_value(p.price) AS price,
       min(b.event_time) AS bought_later_at
FROM carts c
JOIN prices p ON p.user_id = c.user_id AND p.user_session = c.user_session AND p.product_id = c.product_id
  AND p.event_time = c.carted_at
LEFT JOIN timed b ON b.event_type = 'purchase' AND b.user_id = c.user_id AND b.product_id = c.product_id
  AND b.event_time > c.carted_at
GROUP BY ALL
"""

CUSTOMER_RFM_SCORES_SQL = CLEAN_SALES_SQL + """
, buyers AS (
  SELECT user_id, max(event_date) AS last_purchase, count(*) AS purchases,
         CAST(sum(price) AS DECIMAL(20,2)) AS spend
  FROM buys GROUP BY user_id
)
SELECT user_id, last_purchase, CAST(max(last_purchase) OVER () - last_purchase AS INT) AS recency_days, purchases, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS spend_score
FROM buyers
"""
