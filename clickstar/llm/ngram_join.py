"""N-gram Jaccard join: which documents share nearly all of their word n-grams.

A document's set holds its distinct word n-grams.  Two documents are linked
when their sets' Jaccard similarity reaches a threshold.  Every link is checked
exactly, and the chance to miss one is negligible (see 2).  The join runs in
four steps:

1. Documents with equal sets fold into one entry, so copies cost nothing later.
2. Candidates.  Every set is sorted in one global order and gives a few keys,
   such that linked sets share one, and only sets that share a key go on.  A
   small set gives its first n-grams, where common n-grams come last: linked sets
   cannot miss each other there.  A larger set is cut at fixed hashes into
   segments so short that linked sets agree in twenty whole segments on average;
   the chance that a pair just at the threshold agrees in none is about 2e-9.
3. Each cluster of candidates goes to a task that counts the n-grams which its
   sets share, for all pairs at once.  A large cluster is cut into blocks, and
   each pair of blocks is a task.
4. Links become components, each named by its smallest doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.components import connected_components
from clickstar.llm.tables import join_few, key_filter, may_hold, own_columns, stored_rows, without
from clickstar.llm.words import WHITESPACE, WordRule, Words, grams, mixed, sequence_key, slices, split_words
from clickstar.sources.store import materialize

RULE = WordRule(WHITESPACE, lower=True)

#: N-grams in one block of a cluster; a task holds two blocks.
BLOCK = 1 << 20
#: Sets with fewer n-grams count as so many, which bounds the pairs in a task.
LEAST = 256
#: Small clusters are gathered into groups of about so many sets.
GROUP = 512
#: N-grams held by more than one in so many sets are counted by a matrix product.
DENSE = 8
#: Counts that a task works on at once.
CELLS = 1 << 21
#: Sizes in the same band (up to 1.5 times the smallest) share their cuts.
BAND = 1.5
#: Segments in which sets just at the threshold agree, on average.
AGREE = 20
#: Common n-grams that small sets put last, at most; more or fewer change the work, not the result.
COMMON = 1 << 17


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams, sorted; a shorter text is one n-gram, an empty one none."""
    keys, at = grams(words, n)
    bounds = np.searchsorted(at, words.first)
    for k, count in enumerate(words.count):
        if count >= n:
            yield np.unique(keys[bounds[k] : bounds[k + 1]])
        elif count:
            yield np.array([sequence_key(words.key[words.first[k] : words.first[k + 1]])])
        else:
            yield np.empty(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a set, equal for equal sets."""
    return int(mixed(mixed(shingles ^ np.uint64(0x5BD1E995)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


@lru_cache(maxsize=None)
def segments(band: int, percent: int) -> tuple[int, int]:
    """How many segments the sets of a size band are cut into, and the least n-grams of one that counts.

    (0, 0) if the sets are too small for segments of two or more n-grams.
    """
    size = np.array([[BAND**band], [BAND ** (band + 1)]])
    cuts = np.unique(np.geomspace(1, size[1, 0] + 1, 300).astype(int))
    shared, differ = size * 2 * percent / (100 + percent) / cuts, size * (100 - percent) / percent / cuts
    for least in (4, 3, 2):
        fewer = sum(shared**k / factorial(k) for k in range(least)) * np.exp(-shared)
        enough = np.flatnonzero((cuts * np.exp(-differ) * (1 - fewer)).min(0) >= AGREE)
        if len(enough):
            return int(cuts[enough[0]]), least
    return 0, 0


def bands(size: int, percent: int) -> range:
    """Size bands in which a set meets those linked to it: that of the smaller set counts."""
    band = lambda x: int(np.log(x) / np.log(BAND) + 1e-9)
    return range(band(-(-size * percent // 100)), band(size) + 1)


def candidate_keys(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of a sorted set, of which sets at least `percent` similar share one.

    `common` has the most frequent n-grams, sorted.
    """
    size, found = len(shingles), []
    for band in bands(size, percent):
        if int(BAND ** (band + 1)) * (100 - percent) < percent:
            continue  # sets as small as these are linked only if equal
        cuts, least = segments(band, percent)
        if not cuts:
            last = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles if len(common) else shingles < 0
            first = np.concatenate([shingles[~last], shingles[last]])[: size - -(-size * percent // 100) + 1]
            found.append(mixed(first + np.uint64(band)))
            continue
        part = ((shingles >> np.uint64(32)) * np.uint64(cuts)) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        total = np.add.reduceat(mixed(shingles), start) + part[start] * np.uint64(0x9E3779B97F4A7C15)
        found.append(mixed(total[np.diff(np.append(start, size)) >= least] + np.uint64(band)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def join_cluster(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set of `left` with the sets of `right` linked to it; every pair comes once in both directions.

    A product of two 0/1 matrices counts the n-grams that many sets of `right`
    hold; for the others, the holders are looked up one by one.
    """
    size = np.array(list(map(len, sets)))
    tokens, number = np.unique(np.concatenate([sets[k] for k in right]), return_inverse=True)
    held = np.bincount(number, minlength=len(tokens))
    holder = np.repeat(np.arange(len(right)), size[right])
    column = np.where(held * DENSE > len(right), np.cumsum(held * DENSE > len(right)), 0) - 1
    width = column.max() + 1
    matrix = np.zeros((len(right), width), np.float32)
    matrix[holder[column[number] >= 0], column[number[column[number] >= 0]]] = 1
    holder, start = holder[np.argsort(number, kind="stable")], np.cumsum(held) - held

    probe = np.concatenate([sets[k] for k in left])
    row = np.repeat(np.arange(len(left)), size[left])
    number = np.minimum(np.searchsorted(tokens, probe), len(tokens) - 1)
    found = tokens[number] == probe
    row, number = row[found], number[found]
    looked_up = np.where(column[number] < 0, held[number], 0)
    cost = np.bincount(row, looked_up, len(left)) + len(right) + width
    part = (np.cumsum(cost) // CELLS).astype(int)  # so many cells and look-ups at once
    for lo, hi in pairwise([*np.flatnonzero(np.diff(part, prepend=-1)), len(left)]):
        of = slice(*np.searchsorted(row, [lo, hi]))
        near, token, times = row[of] - lo, number[of], looked_up[of]
        common = np.zeros((hi - lo, width), np.float32)
        common[near[times == 0], column[token[times == 0]]] = 1
        at = np.arange(times.sum()) + np.repeat(start[token] - np.cumsum(times) + times, times)
        overlap = np.bincount(np.repeat(near, times) * len(right) + holder[at], minlength=(hi - lo) * len(right))
        overlap = overlap.reshape(hi - lo, len(right)) + (common @ matrix.T).astype(np.int64)
        linked = overlap * (100 + percent) >= percent * (size[left[lo:hi], None] + size[right])
        for k, others in zip(left[lo:hi], linked, strict=True):
            others = right[others]
            yield k, others[others != k]


def _small_sets(n: int, percent: int, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches, text):
            words = split_words(part.column(text), RULE)
            small = [x for x in shingle_sets(words, n) if len(x) and not segments(bands(len(x), percent)[0], percent)[0]]
            new = {set_id(x): x for x in small if set_id(x) not in seen}
            seen.update(new)
            if new:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(list(new.values())).view(np.int64))], ["shingle"])

    return run


def common_shingles(docs: DataFrame, n: int, percent: int, text: str) -> np.ndarray:
    """The n-grams that most small sets hold, COMMON at most, sorted."""
    counts = docs.select(text).mapInArrow(_small_sets(n, percent, text), "shingle long").groupBy("shingle").count()
    level = F.floor(4 * F.log2("count"))
    counts = materialize(counts.where("count > 1").withColumn("level", level), "common")
    least, total = 0, 0
    for row in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > COMMON:
            least = row.level + 1
            break
    chosen = counts.where(F.col("level") >= least).select("shingle").toArrow()
    return np.sort(chosen.column("shingle").to_numpy().view(np.uint64))


def _keys(n: int, percent: int, text: str, common: Broadcast, shared: Broadcast | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a copy met again in this task adds nothing
        for part in slices(batches, text):
            names, keys = [], []
            for shingles in shingle_sets(split_words(part.column(text), RULE), n):
                if len(shingles) and (name := set_id(shingles)) not in seen:
                    seen.add(name)
                    own = candidate_keys(shingles, percent, common.value)
                    keys.append(own if shared is None else own[may_hold(shared.value, own)])
                    names.append(np.full(len(keys[-1]), name))
            if keys:
                key, name = np.concatenate(keys).view(np.int64), np.concatenate(names)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(name)], ["key", "set_id"])

    return run


def _sizes(n: int, text: str, key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            sets = list(shingle_sets(split_words(part.column(text), RULE), n))
            names = pa.array([set_id(x) if len(x) else None for x in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*part.select([key, "version"]).columns, pa.array(list(map(len, sets)), pa.int64()), names], [key, "version", "n_shingles", "set_id"]
            )

    return run


def _payload(n: int, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            sets = list(shingle_sets(split_words(part.column(text), RULE), n))
            same = [set_id(x) == name for x, name in zip(sets, part.column("set_id").to_pylist(), strict=True)]
            kept = part.select(["set_id", "copies", "cluster", "blocks", "bucket"])
            yield kept.append_column("shingles", pa.array([x.tobytes() for x in sets], pa.binary())).filter(pa.array(same, pa.bool_()))

    return run


def _links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("cluster", "ascending"), ("set_id", "ascending")])
        named = group.column("set_id").to_numpy()
        group = group.filter(pa.array(np.append(True, named[1:] != named[:-1])))  # rows may repeat a doc_id
        name, copies, cluster, block, a, b = (
            group.column(c).to_numpy() for c in ("set_id", "copies", "cluster", "block", "block_a", "block_b")
        )
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("shingles")]
        root, links = name.copy(), np.zeros(len(name), np.int64)
        edges = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1], [True]]))
        out: list[tuple[int, int]] = []
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            inside = np.arange(hi - lo)
            left, right = inside[block[lo:hi] == a[lo]], inside[block[lo:hi] == b[lo]]
            if not len(left) or not len(right):
                continue
            lowest = inside.copy()
            for k, others in join_cluster(sets[lo:hi], left, right, percent):
                links[lo + k] += copies[lo + others].sum()
                if a[lo] != b[lo]:
                    links[lo + others] += copies[lo + k]
                if (lowest[others] != lowest[k]).any():
                    joined = np.unique(lowest[np.append(others, k)])
                    lowest[np.isin(lowest, joined)] = joined[0]
            root[lo:hi] = name[lo + lowest]
        return pa.table({"set_id": name, "root": root, "links": links})

    return run


def similar_documents(
    docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document with its component of similar documents.

    Returns (key, n_shingles, component_id, n_links): the size of the document's
    set of n-word shingles, the smallest key that links lead to (itself
    included), and how many other documents it is linked to.  Documents are
    linked when 100 * intersection >= percent * union.  Words are split at ASCII
    white space and A-Z count as a-z.  A text of fewer than n words is a single
    shingle.  A text without words, or a null one, is linked with nothing.
    Rows that repeat a key count as documents of their own.  Rows without a key
    link others like any row; a component without any key has none either.
    """
    docs = docs.select(key, text, F.xxhash64(text).alias("version"))
    kind = docs.schema[key].dataType.simpleString()
    sizes = materialize(docs.mapInArrow(_sizes(n, text, key), f"`{key}` {kind}, version long, n_shingles long, set_id long"), "sets")
    place = F.struct(F.col(key).alias("id"), "version").alias("place")  # finds a text again, with or without a key
    classes = sizes.where("set_id is not null").groupBy("set_id")
    classes = classes.agg(F.min(key).alias("first"), F.min(place).alias("place"), F.count("*").alias("copies"), F.max("n_shingles").alias("size"))

    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, n, percent, text))
    keys = lambda *shared: docs.select(text).mapInArrow(_keys(n, percent, text, common, *shared), "key long, set_id long")
    shared = keys().groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    rows = materialize(keys(key_filter(shared.select("key"))), "keys")
    near = rows.join(rows.groupBy("key").agg(F.min("set_id").alias("low")), "key").where("set_id != low").select("set_id", "low")
    clusters = connected_components(near).withColumnRenamed("node", "set_id").withColumnRenamed("component", "cluster")

    # small clusters share a group, large ones are cut into blocks
    members = materialize(clusters.join(classes.drop("first"), "set_id"), "members")
    groups = max(1, members.count() // GROUP)
    blocks = members.groupBy("cluster").agg(F.count("*").alias("members"), F.sum(F.greatest("size", F.lit(LEAST))).alias("size"))
    blocks = blocks.select(
        "cluster",
        F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"),
        F.when((F.col("members") > GROUP) | (F.col("size") > BLOCK), F.col("cluster"))
        .otherwise(F.pmod(F.xxhash64("cluster"), F.lit(groups)))
        .alias("bucket"),
    )
    chosen = materialize(members.drop("size").join(blocks, "cluster"), "candidates")
    sets = join_few(docs.select(text, place), chosen, "place").mapInArrow(
        _payload(n, text), "set_id long, copies long, cluster long, blocks int, bucket long, shingles binary"
    )
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pairs = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumn("block_a", F.least("block", "other")).withColumn("block_b", F.greatest("block", "other"))
    links = pairs.groupBy("bucket", "block_a", "block_b").applyInArrow(_links(percent), "set_id long, root long, links long")
    links = materialize(links, "similar")

    components = connected_components(links.where("set_id != root").select("set_id", "root"))
    named = classes.join(components, classes.set_id == components.node, "left").select(
        "set_id", "first", "copies", F.coalesce("component", "set_id").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    named = named.join(smallest, "component").join(counts, "set_id", "left")
    named = named.select("set_id", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return sizes.join(named, "set_id", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each component, the one with the smallest doc_id; columns stay as they are.

    A row without a doc_id is kept only if no row of its component has one.  Of
    rows that repeat the smallest doc_id, one is kept.  Rows without words stay.
    """
    rows = stored_rows(docs, "doc_id", "text")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id").alias("place")
    found = similar_documents(rows.select(place, "text"), n, percent, key="place")
    others = materialize(found.where("place != component_id").select("place.id"), "copies")
    return without(rows, others).select(*own_columns(docs, "doc_id", "text"))
