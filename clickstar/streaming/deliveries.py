"""Structured Streaming over delivery files of late rows.

Deliveries land as Parquet files in a folder; the file source picks each new
file up once, and the query's checkpoint (in the shared folder) records what
was consumed, so a restarted query neither loses nor repeats a file.

* `ingest_late_stream` appends each micro-batch's new events to the clean log
  through `foreachBatch`.  The log is partitioned by epoch and event date.  Each
  micro-batch writes only partitions of its own epoch, with dynamic overwrite,
  and compares its rows with the earlier epochs on the dates it touches, so a
  micro-batch that is run again after a failure writes the same rows again
  instead of adding them twice.
* `monthly_sales_stream` and `batch_totals_stream` are streaming aggregates.
  Without a watermark, rows however late still update their month or batch;
  their state holds one row per month or per delivery batch, which the fixed
  time span bounds.  Each trigger rewrites the small complete result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from clickstar.functions.exprs import is_type
from clickstar.operators.clean import is_sale, sales_events, valid_event
from clickstar.operators.late import LATE_COLUMNS, late_additions, stored_on_dates
from clickstar.sources.tables import LATE_EVENT_SCHEMA, RAW_EVENT_SCHEMA


def delivery_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """A stream of late rows from the delivery files in `folder` matching `file_glob`."""
    return (
        spark.readStream.schema(LATE_EVENT_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("latestFirst", "false")
        .parquet(folder)
    )


_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        *RAW_EVENT_SCHEMA.fields,
        T.StructField("epoch", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)

#: The epoch of the main export's rows, which come before any delivery.
_EXPORT = -1


def streamed_log(spark: SparkSession, location: str) -> DataFrame:
    """The clean log that `ingest_late_stream` keeps at `location`; no rows before the first delivery."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(location)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], _LOG_SCHEMA)
        raise


def ingested_rows(spark: SparkSession, location: str) -> DataFrame:
    """The rows that deliveries have added to the log at `location`."""
    return streamed_log(spark, location).where(F.col("epoch") > _EXPORT)


def _append(rows: DataFrame, epoch: int, location: str) -> None:
    dated = rows.withColumns({"epoch": F.lit(epoch).cast("bigint"), "event_date": F.to_date("event_time")})
    # Few files a date, while a busy date still splits over several tasks.
    writer = dated.hint("rebalance", F.col("event_date")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("epoch", "event_date").parquet(location)


def ingest_late_stream(stream: DataFrame, export: DataFrame, location: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append the new events of each arriving delivery to the clean log at `location`.

    `export` is the clean log of the main export (the nine columns), which the
    first micro-batch stores.  Rows of deliveries carry their batch_no.  A
    delivery batch may come in several files and micro-batches, as long as
    smaller numbers come first.  The checkpoint belongs to the log: keep or drop
    both together.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id == 0:
            _append(export.withColumn("batch_no", F.lit(None).cast("bigint")), _EXPORT, location)
        earlier = streamed_log(batch.sparkSession, location).where(F.col("epoch") < epoch_id)
        _append(late_additions(stored_on_dates(earlier, batch, LATE_COLUMNS), batch), epoch_id, location)

    writer = stream.select(*LATE_COLUMNS).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _overwrite(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def monthly_sales_stream(stream: DataFrame, result: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Purchase rows and revenue per month of event time, kept current as deliveries arrive.

    Every delivered copy counts, re-deliveries included.
    """
    buys = sales_events(stream.where(valid_event())).where(is_type("purchase"))
    monthly = buys.groupBy(
        F.year("event_time").alias("year"), F.month("event_time").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_o_p"), F.sum("price").cast("decimal(20,2)").alias("tot_rev"))
    writer = monthly.writeStream.outputMode("complete").foreachBatch(_overwrite(result))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def batch_totals_stream(stream: DataFrame, result: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Per delivery batch: purchase rows and their revenue (0 when none), kept current."""
    is_buy = F.coalesce(valid_event() & is_sale(("purchase",)), F.lit(False))
    flagged = stream.select("batch_no", "price", is_buy.alias("is_buy"))
    totals = flagged.groupBy("batch_no").agg(
        F.count_if("is_buy").alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("is_buy"), F.col("price"))), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_overwrite(result))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def running_totals(batch_totals: DataFrame) -> DataFrame:
    """Purchases and revenue to date after each batch, from per-batch totals.

    One row per delivery batch: a table the time span bounds, so the
    running window over all of it is small at any data size.
    """
    upto = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return batch_totals.select(
        "batch_no",
        F.sum("purchases").over(upto).cast("bigint").alias("purchases_to_date"),
        F.sum("revenue").over(upto).cast("decimal(20,2)").alias("revenue_to_date"),
    ).orderBy("batch_no")


_LATE_SALES = """
WITH buys AS (
  SELECT * FROM late_events
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
    AND event_time IS NOT NULL AND price IS NOT NULL AND brand IS NOT NULL
    AND category_code IS NOT NULL AND user_session IS NOT NULL
)
"""

# Final results of the streaming aggregates, in SQL over the whole delivery table.
STREAM_MONTHLY_SALES_SQL = _LATE_SALES + """
SELECT CAST(year(event_time) AS INT) AS year, CAST(month(event_time) AS INT) AS month,
       count(*)::BIGINT AS n_o_p, CAST(sum(price) AS DECIMAL(20,2)) AS tot_rev
FROM buys GROUP BY 1, 2 ORDER BY 1, 2
"""

STREAM_KPI_BY_BATCH_SQL = _LATE_SALES + """
, per_batch AS (
  SELECT b.batch_no, count(buys.batch_no) AS n, coalesce(sum(buys.price), 0) AS rev
  FROM (SELECT DISTINCT batch_no FROM late_events) b LEFT JOIN buys ON b.batch_no = buys.batch_no
  GROUP BY b.batch_no
)
SELECT batch_no, CAST(sum(n) OVER (ORDER BY batch_no) AS BIGINT) AS purchases_to_date,
       CAST(sum(rev) OVER (ORDER BY batch_no) AS DECIMAL(20,2)) AS revenue_to_date
FROM per_batch ORDER BY batch_no
"""
