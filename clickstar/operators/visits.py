"""Visits: stretches of a user's clicks without a long pause.

A click is the shortest visit, and visits merge: those of one user that lie no
further apart than the pause make up one.  So visits can be built from parts, in
any order.  Parts are kept by date, as a user whose clicks fill a third of the
log has only so many visits a day; what crosses midnight is merged last, from
those few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.exprs import is_type

#: Minutes without a click after which the next one starts a new visit.
IDLE_MINUTES = 30

COUNTS = ("events", "views", "carts", "purchases")
VISIT_COLUMNS = ("user_id", "started_at", "ended_at", *COUNTS)


def single_clicks(clean: DataFrame) -> DataFrame:
    """Each clean row with a time as a visit of its own, with its event_date; clicks of the same second are one."""
    one = lambda name: F.count_if(is_type(name))
    return clean.where(F.col("event_time").isNotNull()).groupBy("user_id", F.col("event_time").alias("started_at")).agg(
        F.first("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        one("view").alias("views"),
        one("cart").alias("carts"),
        one("purchase").alias("purchases"),
    ).withColumn("event_date", F.to_date("started_at"))


def merge_visits(parts: DataFrame, *within: str, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Visits made of `parts`, which are visits themselves; with `within`, only parts equal in those columns merge."""
    order = Window.partitionBy("user_id", *within).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.expr(f"interval {int(idle_minutes)} minutes")
    opens = F.coalesce(F.col("started_at") > reached + pause, F.lit(True)).cast("int")
    numbered = parts.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(order))
    merged = numbered.groupBy("user_id", *within, "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *(F.sum(c).alias(c) for c in COUNTS)
    )
    return merged.select(*VISIT_COLUMNS, *within)


# Visits of the whole log, in SQL.
VISITS_SQL = f"""
WITH clicks AS (
  SELECT user_id, event_time, event_type,
         lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before
  FROM shop_events
  WHERE event_type IN ('view', 'cart', 'purchase', 'return')
    AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR event_time > before + INTERVAL {IDLE_MINUTES} MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit
  FROM clicks
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*)::BIGINT AS events,
       (count(*) FILTER (event_type = 'view'))::BIGINT AS views,
       (count(*) FILTER (event_type = 'cart'))::BIGINT AS carts,
       (count(*) FILTER (event_type = 'purchase'))::BIGINT AS purchases
FROM numbered GROUP BY user_id, visit
"""
