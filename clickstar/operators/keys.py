"""Dense surrogate keys, 1 to N in a given order, assigned without a global window.

A `row_number()` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted on the ordering columns,
each row records its partition and its position inside it, and the rows are
written once to the shared folder.  A tiny table of partition sizes (one row
per partition) then gives each partition its offset, which is broadcast back.
The write matters: range bounds come from a sample and the order of rows
arriving from a shuffle is not fixed, so a recomputation after a lost
executor could place rows differently.  Reading stored positions keeps the
keys consistent.

Range partitioning splits on the whole ordering key, so one hot value of the
first column (a crawler account, say) still spreads over several tasks.

Tables that are small by nature, such as a calendar or a category
vocabulary, can ask for a single-task `row_number` instead, which skips the
sampling job, the write and the offset join.  Its keys are the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.sources.store import materialize

_PART = "_key_part"
_POS = "_key_pos"
_OFFSET = "_key_offset"


def with_surrogate_key(
    df: DataFrame,
    order: Sequence[Column | str],
    key_name: str,
    label: str | None = None,
    single_task: bool = False,
) -> DataFrame:
    """`df` with a first column `key_name` numbering its rows 1 to N under `order`.

    `order` columns sort ascending with NULLs first and strings in binary
    order, unless given as explicit sort expressions.  Rows equal in every
    ordering column take consecutive keys in an unspecified order.
    `single_task` is for tables whose size the growth of the data does not
    change.
    """
    sort = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    if single_task:
        return df.select(F.row_number().over(Window.orderBy(*sort)).cast("long").alias(key_name), *df.columns)
    part = F.spark_partition_id()
    tagged = (
        df.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .select(
            "*",
            part.alias(_PART),
            (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(_POS),
        )
    )
    stored = materialize(tagged, label or key_name)
    sizes = stored.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so the unpartitioned window and
    # the broadcast below are safe at any data size.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    return stored.join(F.broadcast(offsets), _PART).select(
        (F.col(_POS) + F.col(_OFFSET) + F.lit(1)).alias(key_name), *df.columns
    )
