"""Joins with tables that are usually small but need not be, and tables with columns of any name."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.sources.store import materialize

#: A table of at most so many narrow rows is broadcast; a larger one is shuffled.
BROADCAST_ROWS = 500_000


def light(stored: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if a count shows that it is small."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def numbered(docs: DataFrame, *used: str) -> DataFrame:
    """`docs` with its columns renamed by position, except `used`, so that none clashes with what an operator adds."""
    return docs.toDF(*(c if c in used else f"column {k}" for k, c in enumerate(docs.columns)))


def own_columns(docs: DataFrame, *used: str, added: tuple[str, ...] = ()) -> list[Column | str]:
    """What to select from a table made of `numbered` rows: the columns of `docs` under their own names, then `added`.

    An added column replaces one of the same name.
    """
    replaced = {c.lower() for c in added}
    names = [(c, f"`{c if c in used else f'column {k}'}`") for k, c in enumerate(docs.columns)]
    return [*(F.col(now).alias(c) for c, now in names if c.lower() not in replaced), *added]


def stored_rows(docs: DataFrame, *used: str) -> DataFrame:
    """`numbered` rows, stored with an id of each row's own as `id`, so that an operator can drop single rows."""
    return materialize(numbered(docs, *used).withColumn("id", F.monotonically_increasing_id()), "rows")


#: A key filter has 2**27 bits (16 MB), whatever the number of keys.
FILTER_BITS = 27


def key_filter(keys: DataFrame) -> Broadcast:
    """A bitmap of a table's one column of evenly spread 64-bit keys, for `may_hold` in tasks.

    Tasks that look for the keys can drop nearly all other rows before a shuffle.
    The more keys, the more other rows pass; a later join or grouping sorts those
    out.
    """
    key = F.col(keys.columns[0])
    bit = F.shiftrightunsigned(key, 64 - FILTER_BITS).bitwiseAND(F.lit(63)).cast("int")
    words = keys.groupBy(F.shiftrightunsigned(key, 64 - FILTER_BITS + 6).alias("at"))
    words = words.agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; False is certain."""
    bit = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) != 0


def join_few(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Join wide rows with a stored table of narrow ones that has a match for few of them.

    If the stored table is too large for a broadcast, a key filter keeps nearly
    all wide rows without a match out of the shuffle.
    """
    if stored.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(stored), key)
    bitmap = key_filter(stored.select(F.xxhash64(key).alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
            yield batch.filter(pa.array(may_hold(bitmap.value, hashes))).select(range(batch.num_columns - 1))

    return rows.select("*", F.xxhash64(key)).mapInArrow(run, rows.schema).join(stored, key)


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """`stored_rows` but those whose id is in `dropped`.

    Ids of neighbouring rows share a row of 64 marks, so that the marks can be
    broadcast, and the rows left unshuffled, for tables 64 times as large.
    """
    bit = F.col("id").bitwiseAND(F.lit(63)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = dropped.groupBy(F.shiftright("id", 6).alias("marks of")).agg(F.bit_or(mark).alias("marks"))
    marks = light(materialize(marks, "marks"))
    kept = rows.join(marks, F.shiftright("id", 6) == F.col("marks of"), "left")
    return kept.where(F.coalesce("marks", F.lit(0).cast("long")).bitwiseAND(mark) == 0).drop("marks of", "marks")
