"""Where the warehouse keeps what it writes.

Jobs write to the shared folder the cluster names in `spark.checkpoint.dir`
(read from the session, never a machine-local temporary folder), so that a
table or a lineage cut survives the loss of any executor.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; clickstar writes its tables and "
            "lineage cuts there, so it must name a folder every executor shares"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/clickstar/{label}-{uuid.uuid4().hex[:12]}"


def input_version(spark: SparkSession, path: str) -> str:
    """A name for the files at `path` as they are now: it follows their names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    total = files.agg(F.sum(each)).first()[0] or 0
    return f"{int(total) % 2**64:016x}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    This cuts the lineage: later jobs read the stored rows instead of
    recomputing them, which matters when the rows carry values (partition
    ids, row positions) that a recomputation after a lost executor could
    assign differently.  One pass, unlike a reliable checkpoint of an
    uncached plan, which computes the plan twice.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"cut-{label}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows round-robin over the cluster's cores when they arrive in fewer splits.

    A source that is one large unsplittable file (a single row group) gives
    one scan task, and everything stored from it inherits that one task.
    Spreading before a table is stored lets every later reader scan it in
    parallel.  Inputs already split at least that finely pass unchanged, so
    a large input costs no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


_PUBLISHED_SCHEMA = "published_at long, location string"


def publish(store: "TableStore", name: str) -> None:
    """Let `published(spark, name)` find the tables of `store` from now on, in place of an earlier build's.

    The earlier tables are not touched, so whoever is reading them can finish.
    """
    row = store.spark.createDataFrame([(time.time_ns(), store.location)], _PUBLISHED_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{shared_dir(store.spark)}/clickstar/published/{name}")


def published(spark: SparkSession, name: str) -> "TableStore":
    """The tables last published under `name`."""
    builds = spark.read.schema(_PUBLISHED_SCHEMA).parquet(f"{shared_dir(spark)}/clickstar/published/{name}")
    return TableStore(spark, builds.agg(F.max_by("location", "published_at")).first()[0])


class TableStore:
    """A folder of named Parquet tables.

    `write` overwrites an earlier table of the same name; `read` returns the
    rows exactly as written (Parquet keeps decimals, timestamps without zone,
    NULLs and text unchanged).
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
