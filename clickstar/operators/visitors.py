"""Distinct visitors of any period from one small summary per day.

A day's summary is a theta sketch of its users: at most 2**14 hashes, however
many visitors it had.  Summaries merge, intersect and subtract, so every question
about periods is answered without the log, exactly while a period has fewer
visitors than a sketch has places and within about one percent beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base-two logarithm of a sketch's places.
PLACES = 14

DAILY = "event_date date, visitors binary"


def daily_visitors(clean: DataFrame) -> DataFrame:
    """One summary per date with a clean row: (event_date, visitors)."""
    dated = clean.where(F.col("event_time").isNotNull()).select(F.to_date("event_time").alias("event_date"), "user_id")
    # each task first folds a date's users, so the crawler's rows or a busy date cost one sketch a task
    return dated.groupBy("event_date").agg(F.theta_sketch_agg("user_id", PLACES).alias("visitors"))


def visitors_between(daily: DataFrame, first: Column | str, last: Column | str) -> DataFrame:
    """The summary of all visitors from `first` to `last`, both included, in one row `visitors`; null without any."""
    inside = F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return daily.where(inside).agg(F.theta_union_agg("visitors", PLACES).alias("visitors"))


def estimate(sketch: Column | str) -> Column:
    """Number of visitors in a summary; 0 for null."""
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")


def rolling_visitors(daily: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Per date: visitors of the `short` and of the `long` days up to it, and those who had also come in the `long` days before.

    Every summary goes to the dates whose periods hold its day, which depends on
    the number of days alone.
    """
    days = F.explode(F.sequence(F.lit(0), F.lit(2 * long - 1))).alias("ago")
    spread = daily.select("visitors", F.col("event_date").alias("day"), days)
    spread = spread.select("visitors", "ago", F.date_add("day", F.col("ago")).alias("event_date"))
    spread = spread.join(F.broadcast(daily.select("event_date")), "event_date", "left_semi")  # one row a day
    within = lambda low, high: F.theta_union_agg(F.when(F.col("ago").between(low, high), F.col("visitors")), PLACES)
    merged = spread.groupBy("event_date").agg(
        within(0, short - 1).alias("recent"), within(0, long - 1).alias("current"), within(long, 2 * long - 1).alias("previous")
    )
    return merged.select(
        "event_date",
        estimate("recent").alias(f"visitors_{short}d"),
        estimate("current").alias(f"visitors_{long}d"),
        estimate(F.theta_intersection("current", "previous")).alias(f"returning_{long}d"),
    )


# The exact figures, in SQL over the log.
ROLLING_VISITORS_SQL = """
WITH r AS (
  SELECT DISTINCT CAST(event_time AS DATE) AS d, user_id FROM shop_events
  WHERE event_type IN ('view', 'cart', 'purchase', 'return')
    AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), ago AS (
  SELECT o.d AS event_date, r.user_id, bool_or(r.d > o.d - 7) AS recent, bool_or(r.d > o.d - 30) AS now, bool_or(r.d <= o.d - 30) AS before
  FROM (SELECT DISTINCT d FROM r) o JOIN r ON r.d <= o.d AND r.d > o.d - 60 GROUP BY 1, 2
)
SELECT event_date, (count(*) FILTER (recent))::DOUBLE AS visitors_7d, (count(*) FILTER (now))::DOUBLE AS visitors_30d,
       (count(*) FILTER (now AND before))::DOUBLE AS returning_30d
FROM ago GROUP BY 1
"""
