"""Importance resampling: draw the documents that read most like a target text.

A text's features are its runs of one to three words.  Separators are collapsed
to single blanks, and an overlapped regular expression then walks over the text:
a match starts at every word, bounded by what stands around it, and its groups
are the runs from there.  Their checksums fall into a fixed number of buckets.
A bucket that the target fills more than the corpus does adds to a document's
weight, one that it fills less takes away.  With Gumbel noise on top, taking the
highest scores draws documents in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import floor, log
from operator import methodcaller
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.tables import light, own_columns, stored_rows
from clickstar.llm.words import NOT_ALPHANUMERIC, slices, span_sums, text_bytes
from clickstar.operators.keys import with_surrogate_key
from clickstar.sources.store import materialize

#: Longest run of words that is a feature.
LONGEST = 3
#: Buckets that features fall into; at most 2**16.
BUCKETS = 10_000

_FOLDED = bytes(32 if x in NOT_ALPHANUMERIC else x + 32 if 65 <= x <= 90 else x for x in range(256))


@lru_cache(maxsize=None)
def _runs(longest: int) -> regex.Pattern:
    """From each word on: the runs of `longest` words, one word less, and so on down to one, as groups."""
    word = "[^ ]++"
    for _ in range(longest - 1):
        word = f"({word})(?: [^ ]++)?+"
    return regex.compile(rf"(?<![^ ])(?:{word})(?![^ ])".encode())


def feature_buckets(text: bytes, longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of each of its features."""
    plain = b" ".join(text.translate(_FOLDED).split())
    spans = map(methodcaller("group", *range(longest)), _runs(longest).finditer(plain, overlapped=True))
    if longest == 1:
        spans = ((x,) for x in spans)
    found = np.fromiter(map(crc32, chain.from_iterable(spans)), np.uint32).reshape(-1, longest)
    # the last words have fewer runs: there, longer groups only repeat the shorter ones
    whole = np.arange(len(found))[:, None] + np.arange(longest, 0, -1) <= len(found)
    return len(found), (found[whole] % buckets).astype(np.uint16)


def _features(text: str, longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            data, offset = text_bytes(part.column(text))
            found = [feature_buckets(data[a:b].tobytes(), longest, buckets) for a, b in zip(offset[:-1], offset[1:], strict=True)]
            added = [
                pa.array([words for words, _ in found], pa.int64()),
                pa.array([len(x) for _, x in found], pa.int64()),
                pa.array([x.tobytes() for _, x in found], pa.binary()),
            ]
            rest = part.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rest.columns, *added], [*rest.schema.names, "n_words", "n_features", "buckets"])

    return run


def _bucket_counts(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(text_bytes(batch.column("buckets"))[0].view(np.uint16), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    return run


def _weights(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offset = text_bytes(batch.column("buckets"))
            weight = span_sums(gains[data.view(np.uint16)], offset[:-1] // 2, offset[1:] // 2)
            rest = batch.drop_columns(["buckets"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(weight)], [*rest.schema.names, "weight"])

    return run


def _featured(docs: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """`docs` with the features of `text` in its place."""
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != text)
    return docs.mapInArrow(_features(text, longest, buckets), f"{kept}n_words long, n_features long, buckets binary")


def bucket_counts(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of a table fall into each bucket."""
    counts = featured.select("buckets").mapInArrow(_bucket_counts(buckets), "bucket long, features long")
    counts = counts.groupBy("bucket").agg(F.sum("features").alias("features")).toArrow()  # at most one row a bucket
    total = np.zeros(buckets, np.int64)
    total[counts.column("bucket").to_numpy()] = counts.column("features").to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: 1000 times the log of how much likelier the target is to hold it.

    Every bucket counts one feature more than it has, and gains are rounded down.
    """
    size = len(corpus)
    S, T = float(corpus.sum()) + size, float(target.sum()) + size
    ratio = (((t + 1.0) * S) / ((s + 1.0) * T) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([floor(1000 * log(x)) for x in ratio], np.int64)


def _ranked(docs: DataFrame, target: DataFrame, percent: int, least_words: int, seed: int, key: str, text: str, longest: int, buckets: int) -> DataFrame:
    featured = materialize(_featured(docs, text, longest, buckets), "features")
    wanted = bucket_counts(_featured(target.select(text), text, longest, buckets), buckets)
    gains = bucket_gains(bucket_counts(featured, buckets), wanted)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in featured.schema if f.name != "buckets"]
    weighed = featured.mapInArrow(_weights(gains), ", ".join([*kept, "weight long"]))

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")
    long = F.col("n_words") >= least_words
    drawn = scored.where(long).count() * percent // 100
    order = [F.desc("score"), F.col(key).asc_nulls_last(), F.col("n_features")]
    ranked = with_surrogate_key(scored.where(long), order, "rank", "ranks")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~long).withColumn("rank", F.lit(None).cast("long")))


def score_resemblance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
    longest: int = LONGEST,
    buckets: int = BUCKETS,
) -> DataFrame:
    """How much each row of `docs` reads like the texts of `target`: (key, n_words, n_features, weight, score, rank).

    Words are runs of ASCII letters, digits and all characters beyond ASCII, A-Z
    as a-z.  `weight` sums up the gains of a text's features and `score` adds
    noise that depends on the seed and the key alone.  `rank` counts from 1 the
    `percent` of the rows with at least `least_words` words that score highest,
    ties to the smaller key; it is null for all others.  Null and empty texts
    have no features and weigh 0.  Rows that repeat a key are scored each for
    itself, with the same noise, and rows without a key share theirs.
    """
    found = _ranked(docs.select(key, text), target, percent, least_words, seed, key, text, longest, buckets)
    return found.select(key, "n_words", "n_features", "weight", "score", "rank")


def draw_resembling(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of `docs` that `score_resemblance` ranks, columns as they are."""
    rows = stored_rows(docs, key, text)
    found = _ranked(rows.select("id", key, text), target, percent, least_words, seed, key, text, LONGEST, BUCKETS)
    drawn = materialize(found.where("rank is not null").select("id"), "drawn")
    return rows.join(light(drawn), "id", "left_semi").select(*own_columns(docs, key, text))
