"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words, and each of its documents expects
target / size copies.  The expected copies are summed up along the source, one
random offset is added, and a document is emitted once for each whole number
that its stretch of the sum crosses.  So each document comes out with its
expected copies rounded down or up, and each source close to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.tables import light, numbered, own_columns
from clickstar.sources.store import materialize

#: The documents of a source are summed up in so many parts for each class of sizes.
PARTS = 128


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float, source: str = "source") -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    `sizes` has one row (source, source_size) for each source.  The weights go to
    the sources in code-point order, nulls last, and repeat.  All sources'
    sizes together are shared out by weight, but no source gets over `most`
    times its own size; what is left is shared again among the others.
    """
    place = Window.orderBy(F.col(source).asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(place) - 1, len(weights)) + 1)
    capped = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # sources reach their caps in this order while the level of the others rises
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col(source).asc_nulls_last())
    so_far, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(so_far), F.lit(0))) / F.sum("weight").over(onward)
    return (
        capped.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(source, "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def _with_copies(docs: DataFrame, weights: Sequence[float], most: float, seed: int, key: str, text: str, source: str) -> DataFrame:
    sized = numbered(docs, key, text, source).withColumn("size", word_count(text))
    sizes = materialize(sized.groupBy(source).agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = materialize(source_targets(sizes, weights, most, source), "targets").withColumnRenamed(source, "of_source")

    part = [F.col(source), F.floor(8 * F.log2(F.col("size") + 1)).alias("size_class"), F.pmod(F.xxhash64(key), F.lit(PARTS)).alias("part")]
    counts = sized.groupBy(*part).agg(F.count("*").alias("documents"))
    before = Window.partitionBy(source).orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(source).alias("in_source"),
        F.col("size_class").alias("in_class"),
        F.col("part").alias("in_part"),
        F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("before"),
    )
    starts = light(materialize(starts, "starts"))

    within = Window.partitionBy(source, "size_class", "part").orderBy("size", key)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col(source).cast("string"), F.lit(""))), F.lit(1 << 20)) / (1 << 20)
    upto = lambda place: F.floor(place * F.col("share") + F.col("offset"))
    return (
        sized.withColumns({"size_class": part[1], "part": part[2]})
        .withColumn("place", F.row_number().over(within))
        .join(starts, F.col(source).eqNullSafe(F.col("in_source")) & (F.col("size_class") == F.col("in_class")) & (F.col("part") == F.col("in_part")))
        .join(F.broadcast(targets) if targets.count() <= 100_000 else targets, F.col(source).eqNullSafe(F.col("of_source")))
        .withColumns({"share": share, "offset": offset, "place": F.col("place") + F.col("before")})
        .withColumn("copies", upto(F.col("place")) - upto(F.col("place") - 1))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    most: float = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """`docs` with size, source_size and target (in words) and `copies`, how often the mix takes the row.

    No row is taken more than `most` times, rounded up.  Documents are summed up
    by size, so that every source yields long and short ones in proportion.  The
    same rows and seed give the same mix.  Null texts have size 0; null sources
    form a source of their own, and so do empty ones.  The four new columns
    replace those of the same names; others stay, whatever their names.
    """
    found = _with_copies(docs, weights, most, seed, key, text, source)
    return found.select(*own_columns(docs, key, text, source, added=("size", "source_size", "target", "copies")))


def sample_mix(
    docs: DataFrame,
    weights: Sequence[float],
    most: float = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The rows of `docs`, columns as they are, each as often as `mix_sources` takes it."""
    taken = _with_copies(docs, weights, most, seed, key, text, source).where("copies > 0")
    taken = taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return taken.select(*own_columns(docs, key, text, source))
