"""A warehouse that grows by late delivery batches.

Layout under `location`: each table is a folder of loads
(`<table>/load=<n>-<run>/`), and `_loads/` is the commit log, one row per
finished load (load_id, run, first_batch, last_batch).  Readers see only
committed loads.  A load writes its new rows into folders of its own and
commits last, so a run stopped half way leaves nothing visible, and the next
run starts again from the next uncommitted batch.  A load that adds no row is
committed like any other.

A load:

1. takes late rows of batches after the last committed one;
2. adds the new events (see `late_additions`) to the clean log, comparing
   them only with the log's partitions for the dates they touch;
3. gives new users, products, categories and dates keys after the existing
   maximum, in natural order among the new members, keeping every existing
   key; adds new sessions;
4. resolves the new sales against the extended dimensions and numbers them
   after the existing maximum sales_id;
5. records what each of its batches brought (`batch_loads`);
6. commits, recording the last loaded batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.operators import star as st
from clickstar.operators.clean import is_sale, valid_event
from clickstar.operators.late import late_additions, possible_copies, stored_on_dates
from clickstar.operators.keys import with_surrogate_key
from clickstar.plans.warehouse import build_warehouse
from clickstar.sources.store import TableStore, materialize
from clickstar.sources.tables import RAW_EVENT_COLUMNS, RAW_EVENT_SCHEMA

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("first_batch", T.LongType()),
        T.StructField("last_batch", T.LongType()),
    ]
)

# The log as stored: a load without new rows has no file to take the columns from.
_DATED_LOG_SCHEMA = T.StructType([*RAW_EVENT_SCHEMA.fields, T.StructField("event_date", T.DateType())])

_LATE_SCHEMA = T.StructType([T.StructField("batch_no", T.LongType()), *RAW_EVENT_SCHEMA.fields])

# Dimension, natural columns, key column, and whether growth leaves it small.
_KEYED_DIMENSIONS = (
    ("dim_users", ("user_id",), "user_key", False),
    ("dim_products", st.PRODUCT_COLUMNS, "product_key", False),
    ("dim_category", ("category_code",), "category_id", True),
)

# Dimension and the figure of a batch that counts its new members.
_NEW_MEMBERS = {
    "dim_users": "new_users",
    "dim_products": "new_products",
    "dim_category": "new_categories",
    "dim_sessions": "new_sessions",
    "dim_date": "new_dates",
}

_BATCH_COLUMNS = (
    *("batch_no", "received_rows", "rejected_rows", "redelivered_rows", "added_rows"),
    *_NEW_MEMBERS.values(),
    "new_sales",
)
_BATCH_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in _BATCH_COLUMNS])

# Deliveries of at most so many rows are broadcast to the stored tables; larger ones are shuffled with them.
_BROADCAST_ROWS = 500_000

# Tables that the main export leaves without rows.
_LATE_ONLY = {"late_rows": _LATE_SCHEMA, "batch_loads": _BATCH_SCHEMA}


def _first_seen(added: DataFrame, old: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Members (`cols`) of the added rows that `old` lacks, each with the first batch that has it.

    An anti join cannot broadcast the few members on its left, and would shuffle
    the whole stored dimension.  So that is cut to the members first.
    """
    fresh = materialize(added.groupBy(*cols).agg(F.min("batch_no").alias("batch_no")), "members")
    same = lambda a, b: reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in cols])
    if fresh.count() <= _BROADCAST_ROWS:
        members = fresh.select(*cols)
        old = F.broadcast(old.join(F.broadcast(members), same(old, members), "left_semi"))
    return materialize(fresh.join(old, same(fresh, old), "left_anti"), "first-seen")


def _per_batch(members: DataFrame, name: str) -> DataFrame:
    return members.groupBy("batch_no").agg(F.count(F.lit(1)).alias(name))


def _batch_figures(late: DataFrame, news: list[DataFrame]) -> DataFrame:
    """One row per batch of `late`: what it delivered, and the figures of `news` (0 where they lack the batch)."""
    valid = F.coalesce(valid_event(), F.lit(False))
    received = late.groupBy("batch_no").agg(F.count(F.lit(1)).alias("received_rows"), F.count_if(~valid).alias("rejected_rows"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [received, *news])
    figures = [c for c in _BATCH_COLUMNS if c not in ("batch_no", "redelivered_rows")]
    totals = parts.groupBy("batch_no").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures])
    redelivered = F.col("received_rows") - F.col("rejected_rows") - F.col("added_rows")
    return totals.withColumn("redelivered_rows", redelivered).select(*_BATCH_COLUMNS)


class _LoadStore(TableStore):
    """The tables of one load, as a table store."""

    def __init__(self, warehouse: "IncrementalWarehouse", load: str):
        super().__init__(warehouse.spark, warehouse.location)
        self.load = load
        self._warehouse = warehouse

    def path(self, name: str) -> str:
        return self._warehouse._load_path(name, self.load)

    def read(self, name: str) -> DataFrame:
        if name != "clean_events":
            return super().read(name)
        return self.spark.read.schema(_DATED_LOG_SCHEMA).parquet(self.path(name))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        if name != "clean_events":
            return super().write(df, name)
        # The log is partitioned by event date, so a load compares its rows
        # only with the dates it touches (see `load_late`).
        # Range-partitioning on (date, time) gives each task a contiguous run of
        # dates, so each writes few files, while a busy date still splits
        # over several tasks.
        dated = df.select(*RAW_EVENT_COLUMNS, F.to_date("event_time").alias("event_date"))
        dated = dated.repartitionByRange(F.col("event_date").asc_nulls_first(), F.col("event_time").asc_nulls_first())
        dated.write.mode("overwrite").partitionBy("event_date").parquet(self.path(name))
        return self.read(name)


class IncrementalWarehouse:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._commits: list | None = None

    # Commit log --------------------------------------------------------------

    def _log_path(self) -> str:
        return f"{self.location}/_loads"

    def loads(self) -> DataFrame:
        """Committed loads (load_id, first_batch, last_batch); empty before the first build."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path())
        except Exception as err:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def _committed(self) -> list:
        # One row per load: metadata, bounded by the number of runs.
        if self._commits is None:
            self._commits = self.loads().orderBy("load_id").collect()
        return self._commits

    def last_batch(self) -> int | None:
        """The last committed delivery batch, or None before the base build."""
        rows = self._committed()
        return rows[-1]["last_batch"] if rows else None

    def _commit(self, load: str, first_batch: int, last_batch: int) -> None:
        load_id, run = load.split("-")
        row = self.spark.createDataFrame([(int(load_id), run, first_batch, last_batch)], _LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._log_path())
        self._commits = None

    # Tables ------------------------------------------------------------------

    def _load_path(self, table: str, load: str) -> str:
        return f"{self.location}/{table}/load={load}"

    def table(self, name: str) -> DataFrame:
        """A table as of the last committed load."""
        paths = [self._load_path(name, f"{r['load_id']}-{r['run']}") for r in self._committed()]
        if not paths:
            raise RuntimeError(f"no committed load in {self.location}; run initialize first")
        if name in _LATE_ONLY:
            paths = paths[1:]
            if not paths:
                return self.spark.createDataFrame([], _LATE_ONLY[name])
        if name == "clean_events":
            # load=<n>-<run>/event_date=<d>/ under one base, so partitions are discovered alike.
            reader = self.spark.read.schema(_DATED_LOG_SCHEMA).option("basePath", f"{self.location}/{name}")
            return reader.parquet(*paths).drop("load")
        return self.spark.read.parquet(*paths)

    def _write(self, df: DataFrame, name: str, load: str) -> DataFrame:
        return _LoadStore(self, load).write(df, name)

    # Loads -------------------------------------------------------------------

    def initialize(self, clean: DataFrame, base_batch: int = -1) -> None:
        """Build the star from the main export's clean log as load 0."""
        if self._committed():
            return
        load = f"0-{uuid.uuid4().hex[:12]}"
        build_warehouse(clean, _LoadStore(self, load))
        self._commit(load, base_batch, base_batch)

    def load_late(self, late: DataFrame, through_batch: int | None = None) -> DataFrame:
        """Load the batches after the last committed one (up to `through_batch`); returns the added rows."""
        committed = self._committed()
        if not committed:
            raise RuntimeError("initialize the warehouse before loading late batches")
        last = committed[-1]["last_batch"]
        load = f"{committed[-1]['load_id'] + 1}-{uuid.uuid4().hex[:12]}"
        pending = late.where(F.col("batch_no") > F.lit(last))
        if through_batch is not None:
            pending = pending.where(F.col("batch_no") <= F.lit(through_batch))
        bounds = pending.agg(F.min("batch_no").alias("lo"), F.max("batch_no").alias("hi"), F.count(F.lit(1)).alias("rows")).first()
        if bounds["hi"] is None:
            return self.spark.createDataFrame([], _LATE_SCHEMA)

        known = stored_on_dates(self.table("clean_events"), pending)
        if bounds["rows"] <= _BROADCAST_ROWS:
            known = possible_copies(known, pending)
        added = self._write(late_additions(known, pending), "late_rows", load)
        new_clean = self._write(added.select(*RAW_EVENT_COLUMNS), "clean_events", load)

        news = [added.groupBy("batch_no").agg(F.count(F.lit(1)).alias("added_rows"), F.count_if(is_sale()).alias("new_sales"))]
        extended = {}
        for name, cols, key, small in _KEYED_DIMENSIONS:
            old = self.table(name)
            fresh = _first_seen(added.select("batch_no", *cols), old, cols)
            top = old.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).scalar()
            keyed = with_surrogate_key(fresh.select(*cols), list(cols), key, name, single_task=small)
            keyed = keyed.select((F.col(key) + top).alias(key), *cols)
            extended[name] = old.unionByName(self._write(keyed, name, load))
            news.append(_per_batch(fresh, _NEW_MEMBERS[name]))

        old_dates = self.table("dim_date")
        days = added.select("batch_no", F.to_date("event_time").alias("full_date"))
        unseen = _first_seen(days, old_dates, ["full_date"])
        top_date = old_dates.agg(F.coalesce(F.max("date_id"), F.lit(0))).scalar()
        new_dates = st.dim_date(unseen.select(F.col("full_date").cast("timestamp_ntz").alias("event_time")))
        new_dates = new_dates.withColumn("date_id", F.col("date_id") + top_date)
        extended["dim_date"] = old_dates.unionByName(self._write(new_dates, "dim_date", load))

        named = added.where(F.col("user_session").isNotNull()).select("batch_no", F.col("user_session").alias("session_id"))
        sessions = _first_seen(named, self.table("dim_sessions"), ["session_id"])
        self._write(sessions.select("session_id"), "dim_sessions", load)
        news += [_per_batch(unseen, _NEW_MEMBERS["dim_date"]), _per_batch(sessions, _NEW_MEMBERS["dim_sessions"])]
        self._write(_batch_figures(pending, news), "batch_loads", load)

        old_fact = self.table("fact_sales")
        top_sale = old_fact.agg(F.coalesce(F.max("sales_id"), F.lit(0))).scalar()
        resolved = st.resolve_sales(
            new_clean, extended["dim_products"], extended["dim_category"], extended["dim_date"]
        )
        sales = st.fact_table(resolved, "fact_sales")
        self._write(sales.withColumn("sales_id", F.col("sales_id") + top_sale), "fact_sales", load)

        self._commit(load, bounds["lo"], bounds["hi"])
        return added
