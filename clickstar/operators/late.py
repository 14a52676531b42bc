"""Late deliveries: which rows of later batches are new events.

A late row passing the cleaning rule is a re-delivery, and is skipped, when a
row with the same nine values (NULL equal to NULL) is already in the log or
in an earlier batch; otherwise every copy of it in its batch is added.

Both tests are set operations on the nine values, packed into one struct
column.  Struct equality treats two NULL fields as equal, so joins and
groupings on the struct are the null-safe comparison the rule needs, and all
of them hash-partition on the same single column, so one exchange serves
several steps:

1. copies are counted per row and batch, and a grouped minimum gives each
   distinct row its first batch; map-side partial aggregation folds repeated
   copies before the shuffle, so a row repeated in a third of a delivery
   never lands whole in one task;
2. the log is cut to the event dates the late rows touch (a semi join on a
   small set of dates, at most one row per calendar day) and folded to
   distinct rows the same way; an anti join on the struct then drops rows the
   log already holds;
3. the rows left are written out as often as their first batch held them.

None of this depends on how batches are grouped into runs, so loading
batches one at a time or all at once adds the same rows, and loading a batch
twice adds nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.exprs import money_percent
from clickstar.operators.behavior import _half_up
from clickstar.operators.clean import sales_events, valid_event
from clickstar.sources.tables import RAW_EVENT_COLUMNS

LATE_COLUMNS = ("batch_no", *RAW_EVENT_COLUMNS)


def clean_late(late: DataFrame) -> DataFrame:
    """Late rows passing the cleaning rule, with their batch number."""
    return late.select(*LATE_COLUMNS).where(valid_event())


def _row_key() -> F.Column:
    return F.struct(*RAW_EVENT_COLUMNS).alias("_row")


def on_event_dates(log: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of `log` on an event date (NULL included) that some row of `rows` has.

    Only those log rows can equal a row of `rows`, as equal rows share their
    event time.  The set of dates holds at most one row per calendar day, so it
    is broadcast and the log stays where it is.
    """
    dates = rows.select(F.to_date("event_time").alias("_date")).distinct()
    return log.join(F.broadcast(dates), F.to_date(log["event_time"]).eqNullSafe(dates["_date"]), "left_semi")


def stored_on_dates(log: DataFrame, late: DataFrame, columns: tuple[str, ...] = RAW_EVENT_COLUMNS) -> DataFrame:
    """The rows of a stored `log`, partitioned by event_date, that could equal a clean row of `late`.

    A semi join on the partition column lets Spark skip every date that `late`
    does not touch, so a few days of the log are read instead of all of it.  Rows
    without a time sit in a partition of their own, which is always read.
    """
    dates = clean_late(late).select(F.to_date("event_time").alias("event_date")).where(F.col("event_date").isNotNull())
    on_dates = log.join(F.broadcast(dates.distinct()), "event_date", "left_semi")
    return on_dates.unionByName(log.where(F.col("event_date").isNull())).select(*columns)


def possible_copies(log: DataFrame, late: DataFrame) -> DataFrame:
    """The rows of `log` that could equal a row of a small `late`, found by a hash of the nine values.

    The hashes of `late` are broadcast, so the log is read where it lies and
    only the rows found go on to be compared.
    """
    value = F.xxhash64(*RAW_EVENT_COLUMNS)
    hashes = late.select(value.alias("_hash")).distinct()
    return log.join(F.broadcast(hashes), value == F.col("_hash"), "left_semi")


def late_additions(log: DataFrame, late: DataFrame) -> DataFrame:
    """Rows of `late` to add to the clean `log`: batch_no and the nine columns.

    `late` holds batch_no and the nine columns (more columns are ignored);
    `log` holds the nine columns of rows already loaded.  If it has a batch_no
    too, rows of a batch are compared only with those of smaller numbers and of
    none, so that a batch may arrive in several parts.
    """
    rows = clean_late(late)
    copies = rows.groupBy(_row_key(), "batch_no").agg(F.count(F.lit(1)).alias("_copies"))
    firsts = copies.groupBy("_row").agg(F.min(F.struct("batch_no", "_copies")).alias("_first"))
    known = on_event_dates(log, rows)
    if "batch_no" in log.columns:
        since = F.coalesce("batch_no", F.lit(-(2**63)))
        known = known.groupBy(_row_key()).agg(F.min(since).alias("_since"))
        new = firsts.join(known, (firsts["_row"] == known["_row"]) & (known["_since"] < firsts["_first.batch_no"]), "left_anti")
    else:
        new = firsts.join(known.select(_row_key()).distinct(), "_row", "left_anti")
    each = new.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_first._copies"))))
    return each.select("_first.batch_no", *[F.col("_row")[c].alias(c) for c in RAW_EVENT_COLUMNS])


def late_revenue_restatement(log: DataFrame, late: DataFrame) -> DataFrame:
    """Each month's purchase revenue as first reported from `log`, and after all deliveries of `late`.

    Late purchases are those that `late_additions` would add; only purchases are
    compared, as equal rows share their type.  last_batch is the last delivery
    that changed the month.
    """
    reported = sales_events(log, ("purchase",))
    added = late_additions(reported, sales_events(late, ("purchase",)))
    both = reported.select("event_time", "price", F.lit(None).cast("long").alias("batch_no")).unionByName(
        added.select("event_time", "price", "batch_no")
    )
    is_late = F.col("batch_no").isNotNull()
    amount = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("price"))), F.lit(0)).cast("decimal(20,2)")
    monthly = both.groupBy(F.year("event_time").alias("year"), F.month("event_time").alias("month")).agg(
        F.count_if(~is_late).alias("reported_purchases"),
        amount(~is_late).alias("reported_revenue"),
        F.count_if(is_late).alias("late_purchases"),
        amount(is_late).alias("late_revenue"),
        F.max("batch_no").alias("last_batch"),
    )
    return monthly.select(
        "year",
        "month",
        "reported_purchases",
        "reported_revenue",
        "late_purchases",
        "late_revenue",
        (F.col("reported_revenue") + F.col("late_revenue")).cast("decimal(20,2)").alias("restated_revenue"),
        money_percent("late_revenue", "reported_revenue").alias("change_pct"),
        "last_batch",
    )


_NINE = ", ".join(RAW_EVENT_COLUMNS)
_SAME = " AND ".join(f"c.{c} IS NOT DISTINCT FROM f.{c}" for c in RAW_EVENT_COLUMNS)

# The rows a load of every late batch adds, in SQL.
LATE_DELIVERY_MERGE_SQL = f"""
WITH valid AS (
  SELECT batch_no, {_NINE} FROM late_events
  WHERE event_type IN ('view', 'cart', 'purchase', 'return')
    AND user_id IS NOT NULL AND product_id IS NOT NULL
), firsts AS (
  SELECT *, min(batch_no) OVER (PARTITION BY {_NINE}) AS first_batch FROM valid
), clean AS (
  SELECT {_NINE} FROM shop_events
  WHERE event_type IN ('view', 'cart', 'purchase', 'return')
    AND user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT batch_no, {_NINE} FROM firsts f
WHERE batch_no = first_batch AND NOT EXISTS (SELECT 1 FROM clean c WHERE {_SAME})
"""

LATE_REVENUE_RESTATEMENT_SQL = f"""
WITH added AS ({LATE_DELIVERY_MERGE_SQL}), both_logs AS (
  SELECT NULL AS batch_no, {_NINE} FROM shop_events UNION ALL SELECT batch_no, {_NINE} FROM added
), monthly AS (
  SELECT CAST(year(event_time) AS INT) AS year, CAST(month(event_time) AS INT) AS month,
         count(*) FILTER (WHERE batch_no IS NULL) AS reported_purchases,
         coalesce(sum(CAST(price * 100 AS BIGINT)) FILTER (WHERE batch_no IS NULL), 0) AS reported,
         count(batch_no) AS late_purchases,
         coalesce(sum(CAST(price * 100 AS BIGINT)) FILTER (WHERE batch_no IS NOT NULL), 0) AS late,
         max(batch_no) AS last_batch
  FROM both_logs
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    AND price IS NOT NULL AND brand IS NOT NULL AND category_code IS NOT NULL AND user_session IS NOT NULL
  GROUP BY ALL
)
SELECT year, month, reported_purchases, CAST(reported / 100 AS DECIMAL(20,2)) AS reported_revenue,
       late_purchases, CAST(late / 100 AS DECIMAL(20,2)) AS late_revenue,
       CAST((reported + late) / 100 AS DECIMAL(20,2)) AS restated_revenue,
       {_half_up("100 * late", "reported", 2)} AS change_pct, last_batch
FROM monthly
"""

_KNOWN = {
    "new_users": ("user_id",),
    "new_products": ("product_id", "brand", "price"),
    "new_categories": ("category_code",),
    "new_sessions": ("user_session",),
    "new_dates": ("CAST(event_time AS DATE)",),
}
_FIRST_BATCHES = ", ".join(
    f"{name} AS (SELECT batch_no, count(*) AS n FROM (SELECT min(batch_no) AS batch_no FROM everything "
    f"{'WHERE user_session IS NOT NULL ' if name == 'new_sessions' else ''}GROUP BY {', '.join(cols)}) GROUP BY batch_no)"
    for name, cols in _KNOWN.items()
)

# What each late batch brings when the log (batch -1 here) is loaded first.
WAREHOUSE_BATCH_LOADS_SQL = f"""
WITH added AS ({LATE_DELIVERY_MERGE_SQL}), everything AS (
  SELECT -1 AS batch_no, {_NINE} FROM shop_events
  WHERE event_type IN ('view', 'cart', 'purchase', 'return') AND user_id IS NOT NULL AND product_id IS NOT NULL
  UNION ALL SELECT * FROM added
), {_FIRST_BATCHES}, received AS (
  SELECT batch_no, count(*) AS received_rows,
         count(*) FILTER (WHERE event_type IN ('view', 'cart', 'purchase', 'return')
                          AND user_id IS NOT NULL AND product_id IS NOT NULL) AS clean_rows
  FROM late_events GROUP BY batch_no
), kept AS (
  SELECT batch_no, count(*) AS added_rows,
         count(*) FILTER (WHERE event_type IN ('purchase', 'return') AND event_time IS NOT NULL AND price IS NOT NULL
                          AND brand IS NOT NULL AND category_code IS NOT NULL AND user_session IS NOT NULL) AS new_sales
  FROM added GROUP BY batch_no
)
SELECT batch_no, received_rows, received_rows - clean_rows AS rejected_rows,
       clean_rows - coalesce(added_rows, 0) AS redelivered_rows, coalesce(added_rows, 0) AS added_rows,
       {", ".join(f"coalesce({name}.n, 0) AS {name}" for name in _KNOWN)}, coalesce(new_sales, 0) AS new_sales
FROM received LEFT JOIN kept USING (batch_no) {" ".join(f"LEFT JOIN {name} USING (batch_no)" for name in _KNOWN)}
"""
