"""Shards of nearly equal size by longest-processing-time scheduling.

Documents with equal texts must stay together.  Groups are taken from the
largest to the smallest, and each goes to the shard with the least bytes so far,
which a heap keeps at hand.  Only groups that are large beside a shard are
placed one by one; the countless small ones are first tied into a fixed number
of bundles.  The schedule therefore has a bounded length at any input size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.tables import numbered, own_columns
from clickstar.sources.store import materialize

#: Small groups are tied into so many bundles.
BUNDLES = 4096
#: A group is placed alone from this share of all bytes on, so at most so many are.
LARGE = 8192
#: Rows of a shard are numbered in so many parts.
PARTS = 64


def schedule(sizes: Iterable[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each (size, item): the largest first, each to the least loaded shard."""
    loads, placed = [(0, shard) for shard in range(shards)], {}
    for size, item in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = loads[0]
        placed[item] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """`docs` with size (UTF-8 bytes of the text and 16 for the row), text_crc32 and shard, from 0.

    Rows with equal texts share a shard, and a null text counts as an empty one.
    The three new columns replace those of the same names; others stay, whatever
    their names.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    sized = numbered(docs, text).withColumns(
        {"size": (F.octet_length(content) + 16).cast("long"), "text_crc32": F.crc32(content.cast("binary")), "text_hash": F.xxhash64(content)}
    )
    same = ["text_hash", "text_crc32", "size"]
    groups = materialize(sized.groupBy(*same).agg(F.sum("size").alias("bytes")), "groups")
    least = (groups.agg(F.sum("bytes")).first()[0] or 0) / LARGE
    bundle = F.pmod("text_hash", F.lit(BUNDLES))
    large = groups.where(F.col("bytes") >= least).collect()
    small = groups.where(F.col("bytes") < least).groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes")).collect()
    placed = schedule([(g.bytes, (g.text_hash, g.text_crc32, g.size)) for g in large] + [(b.bytes, (b.bundle,)) for b in small], shards)

    spark = docs.sparkSession
    alone = [(*item, shard) for item, shard in placed.items() if len(item) == 3]
    tied = [(*item, shard) for item, shard in placed.items() if len(item) == 1]
    alone = spark.createDataFrame(alone, "text_hash long, text_crc32 long, size long, own_shard int")
    tied = spark.createDataFrame(tied, "bundle long, bundle_shard int")
    return (
        sized.join(F.broadcast(alone), same, "left")
        .withColumn("bundle", bundle)
        .join(F.broadcast(tied), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
        .select(*own_columns(docs, text, added=("size", "text_crc32", "shard")))
    )


def number_slots(sharded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of each shard numbered from 0 without gaps, as `slot`, in an order that depends on `key`.

    `sharded` should hold few and narrow columns, as all of them are sorted.  A
    column named slot is replaced.
    """
    stored = materialize(numbered(sharded, key, "shard").withColumn("part", F.pmod(F.xxhash64(key), F.lit(PARTS))), "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    starts = starts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(key)) - 1
    return (
        stored.withColumn("place", place)
        .join(F.broadcast(starts), ["shard", "part"])
        .withColumn("slot", F.col("place") + F.col("before"))
        .select(*own_columns(sharded, key, "shard", added=("slot",)))
    )
