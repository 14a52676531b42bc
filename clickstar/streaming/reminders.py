"""Reminders for carts that were left: products put in a cart and not bought within a day, as clicks stream in.

Two readings of the click stream, carts and purchases, meet in an outer join with
a time limit.  Once clicks are so far on that no purchase in time can still
arrive, a cart without one comes out, once, and leaves the join's state with all
purchases that no cart can still be waiting for.  The state thus holds the last
days only, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstar.functions.exprs import is_type
from clickstar.operators.clean import valid_event

REMINDER_SCHEMA = "user_id long, product_id long, carted_at timestamp"


def _watched(clicks: DataFrame, kind: str, at: str, late_days: int) -> DataFrame:
    # watermarks need an instant; the log's times have no zone, and the session's is added and taken off again
    rows = clicks.where(is_type(kind)).select("user_id", "product_id", F.col("event_time").cast("timestamp").alias(at))
    return rows.withWatermark(at, f"{int(late_days)} days").dropDuplicates(["user_id", "product_id", at])


def cart_reminders_stream(
    clicks: DataFrame, location: str, checkpoint: str, hours: int = 24, late_days: int = 7, **trigger
) -> StreamingQuery:
    """Append (user_id, product_id, carted_at) of each cart row without a purchase within `hours` to `location`.

    Repeated rows count once.  Clicks may come up to `late_days` late; a cart is
    decided when clicks of both kinds are that much past its time limit, so the
    last days' carts stay open until more clicks arrive.
    """
    valid = clicks.where(valid_event() & F.col("event_time").isNotNull())
    carts = _watched(valid, "cart", "carted_at", late_days)
    buys = _watched(valid, "purchase", "bought_at", late_days).withColumnsRenamed({"user_id": "buyer", "product_id": "bought"})
    in_time = F.col("bought_at").between(F.col("carted_at"), F.col("carted_at") + F.expr(f"interval {int(hours)} hours"))
    both = carts.join(buys, (F.col("user_id") == F.col("buyer")) & (F.col("product_id") == F.col("bought")) & in_time, "left_outer")
    left = both.where(F.col("buyer").isNull()).select("user_id", "product_id", "carted_at")
    writer = left.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(location)


# Carts that the whole log decides, in SQL.
CART_REMINDERS_SQL = """
WITH r AS (
  SELECT DISTINCT user_id, product_id, event_time, event_type FROM shop_events
  WHERE event_type IN ('cart', 'purchase') AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), seen AS (
  SELECT least(max(event_time) FILTER (event_type = 'cart'), max(event_time) FILTER (event_type = 'purchase')) AS upto FROM r
)
SELECT user_id, product_id, event_time AS carted_at FROM r c, seen
WHERE event_type = 'cart' AND event_time < upto - INTERVAL 8 DAY AND NOT EXISTS (
  SELECT 1 FROM r b WHERE b.event_type = 'purchase' AND b.user_id = c.user_id AND b.product_id = c.product_id
    AND b.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
)
"""
