"""Visits kept current while clicks stream in.

The stored visits are partitioned by date and by the micro-batch that last
touched the date.  A micro-batch reads the visits of the dates that its clicks
fall on, merges the clicks into them and writes those dates anew under its own
number; a date's highest number holds.  Clicks may therefore come in any order
and however late.  A micro-batch that is run again after a failure starts from
the same earlier numbers and overwrites what it wrote, so no click counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from clickstar.operators.clean import valid_event
from clickstar.operators.visits import VISIT_COLUMNS, merge_visits, single_clicks
from clickstar.sources.tables import RAW_EVENT_SCHEMA

_STORED = (
    "user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, events long, views long, carts long, purchases long, "
    "event_date date, epoch long"
)


def click_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """A stream of log rows from the files in `folder` matching `file_glob`."""
    return spark.readStream.schema(RAW_EVENT_SCHEMA).option("pathGlobFilter", file_glob).parquet(folder)


def _parts(spark: SparkSession, location: str, before: int | None = None) -> DataFrame:
    """The stored parts of visits, by date, as they were before a micro-batch."""
    try:
        stored = spark.read.schema(_STORED).parquet(location)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], _STORED)
        raise
    if before is not None:
        stored = stored.where(F.col("epoch") < before)
    latest = stored.groupBy("event_date").agg(F.max("epoch").alias("epoch"))  # at most one row a day
    return stored.join(F.broadcast(latest), ["event_date", "epoch"], "left_semi")


def visits(spark: SparkSession, location: str) -> DataFrame:
    """All visits stored at `location`, those across midnight in one piece."""
    return merge_visits(_parts(spark, location)).select(*VISIT_COLUMNS)


def visits_stream(stream: DataFrame, location: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Merge arriving clicks into the visits at `location`; keep or drop them and the checkpoint together."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        clicks = single_clicks(batch)
        dates = clicks.select("event_date").distinct()
        known = _parts(batch.sparkSession, location, epoch_id).join(F.broadcast(dates), "event_date", "left_semi")
        parts = merge_visits(known.drop("epoch").unionByName(clicks), "event_date")
        writer = parts.withColumn("epoch", F.lit(epoch_id)).hint("rebalance", F.col("event_date")).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "epoch").parquet(location)

    writer = stream.where(valid_event()).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
