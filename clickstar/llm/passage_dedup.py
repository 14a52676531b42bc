"""Removal of passages that repeat, by content-defined chunking.

A gear hash rolls over each text's bytes and cuts it after a word wherever the
hash of the last sixteen bytes has a certain form.  The cuts depend on the
content alone, so a passage falls into the same chunks wherever it stands, and
an insertion shifts nothing beyond its own chunk.  Chunks that follow each other
are looked up together, as many as hold a dozen words, so that two texts match
only if they share that many in a row.  Matches that continue each other form a
passage, which is then extended word by word into the chunks around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.tables import key_filter, light, may_hold, numbered, own_columns
from clickstar.llm.words import WHITESPACE, WordRule, Words, run_keys, slices, split_words
from clickstar.sources.store import materialize

RULE = WordRule(WHITESPACE, lower=False)
GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
GEAR[list(WHITESPACE)] = GEAR[32]
#: Bytes that the rolling hash covers.
REACH = 16
#: Where a cut ends that takes a whole text.
_END = 2**31 - 2
#: One word in four ends a chunk, on average.
CUT_BELOW = np.uint32(2**32 // 4)


def chunk_ends(data: np.ndarray, offset: np.ndarray, spaces: np.ndarray) -> np.ndarray:
    """Where chunks end: behind chosen white-space bytes, and at the end of every text."""
    rolled, reach = GEAR[data], 1
    while reach < REACH:
        older = rolled[:-reach] << np.uint32(reach)
        rolled = rolled.copy()
        rolled[reach:] += older
        reach *= 2
    at = np.flatnonzero(spaces)
    begin = offset[np.searchsorted(offset, at, "right") - 1]
    # the low bits see only the last few bytes, so the product's high bits decide
    chosen = (rolled[at] * np.uint32(0x9E3779B1) < CUT_BELOW) & (at - begin >= REACH - 1)
    return np.unique(np.concatenate([at[chosen] + 1, offset[1:]]))


def chunk_bounds(words: Words) -> np.ndarray:
    """The first word of every chunk, and the number of words at the end; no chunk crosses texts."""
    ends = chunk_ends(words.data, words.offset, ~RULE.inside[words.data])
    return np.unique(np.concatenate([words.first, np.searchsorted(words.start, ends)]))


def chunk_runs(words: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, first word and end of runs of chunks that hold `least` words or just over.

    One run starts with each chunk, and one ends with each text.
    """
    bounds = chunk_bounds(words)
    if not len(words.key):
        return words.key, bounds[:0], bounds[:0]
    start = bounds[:-1]
    end = bounds[np.minimum(np.searchsorted(bounds, start + least), len(bounds) - 1)]
    long = np.unique(words.first[1:][words.count >= least])
    start = np.concatenate([start, bounds[np.searchsorted(bounds, long - least, "right") - 1]])
    end = np.concatenate([end, long])
    whole = (end <= words.first[words.text[start] + 1]) & (end - start >= least)
    start, end = np.unique(np.column_stack([start[whole], end[whole]]), axis=0).T
    return run_keys(words.key, start, end), start, end


def _digests(text: str, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            digest = chunk_runs(split_words(part.column(text), RULE), least)[0]
            yield pa.RecordBatch.from_arrays([pa.array(digest.view(np.int64))], ["digest"])

    return run


class _Places:
    """Where words stand in their texts, in characters; white space belongs to the word before it, at a text's start to the first."""

    _OPENS = ((np.arange(256) & 0xC0) != 0x80).astype(np.int64)

    def __init__(self, words: Words):
        self.words = words
        self.chars = np.append(0, np.cumsum(self._OPENS[words.data]))

    def __call__(self, word: np.ndarray, text: np.ndarray) -> np.ndarray:
        w = self.words
        at = np.append(w.start, len(w.data))[word]
        at = np.where(word == w.first[text], w.offset[text], np.where(word == w.first[text + 1], w.offset[text + 1], at))
        return self.chars[at] - self.chars[w.offset[text]]


def _runs(text: str, key: str, least: int, repeated: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words = split_words(part.column(text), RULE)
            digest, start, end = chunk_runs(words, least)
            again = may_hold(repeated.value, digest)
            digest, start, end = digest[again], start[again], end[again]
            owner = words.text[start] if len(start) else start
            first = words.first[owner]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digest.view(np.int64)),
                    *(part.column(c).take(pa.array(owner)) for c in (key, "version")),
                    pa.array((start - first).astype(np.int32)),
                    pa.array((end - first).astype(np.int32)),
                    pa.array(end == words.first[owner + 1]),
                ],
                ["digest", key, "version", "start", "end", "last"],
            )

    return run


def _surroundings(text: str, key: str):
    kind = pa.struct([("word", pa.int64()), ("place", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words = split_words(part.column(text), RULE)
            bounds, place = chunk_bounds(words), _Places(words)
            edges = part.column("edges")
            text_of = np.repeat(np.arange(part.num_rows), edges.value_lengths().to_numpy())
            at, back = (edges.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("at", "back"))
            here = words.first[text_of] + at
            # up to the chunk's other end, away from the edge
            low = bounds[np.maximum(np.searchsorted(bounds, here) - 1, 0)]
            high = bounds[np.minimum(np.searchsorted(bounds, here, "right"), len(bounds) - 1)]
            length = np.where(back, here - np.maximum(low, words.first[text_of]), np.minimum(high, words.first[text_of + 1]) - here)
            offsets = np.append(0, np.cumsum(length))
            step, backward = np.arange(offsets[-1]) - np.repeat(offsets[:-1], length), np.repeat(back, length)
            inside = np.repeat(here, length) + np.where(backward, -1 - step, step)
            near = [words.key[inside].view(np.int64), place(np.where(backward, inside, inside + 1), np.repeat(text_of, length)).astype(np.int32)]
            near = pa.StructArray.from_arrays([*map(pa.array, near)], fields=list(kind))
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c).take(pa.array(text_of)) for c in (key, "version")),
                    pa.array(at.astype(np.int32)),
                    pa.array(back.astype(bool)),
                    pa.array(place(here, text_of).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), near),
                ],
                [key, "version", "at", "back", "here", "near"],
            )

    return run


def _same_text(key: str) -> Column:
    return (F.col(key) == F.col("first.id")) & (F.col("version") == F.col("first.version"))


def _extended(passages: DataFrame, source: DataFrame, key: str, text: str) -> DataFrame:
    """`passages` with their places in characters, and ends that move on as long as the words around equal those around the first copy.

    Within one text the ends stay, as the two copies could run into each other.
    """
    shift = F.col("first.start") - F.col("start")
    edge = lambda at, back: F.struct(F.col(at).alias("at"), F.lit(back).alias("back"))
    edges = passages.withColumn("edge", F.explode(F.array(edge("start", True), edge("end", False)))).select("*", "edge.*")
    edges = edges.withColumn("first_at", (F.col("at") + shift).cast("int")).drop("edge")
    wanted = edges.select(F.col(key).alias("id"), F.col("version").alias("of"), "at", "back").union(
        edges.select("first.id", "first.version", "first_at", "back")
    )
    # a text has at most as many edges as chunks
    wanted = wanted.groupBy("id", "of").agg(F.collect_set(F.struct("at", "back")).alias("edges"))
    wanted = light(materialize(wanted, "edges"))
    texts = source.join(wanted, (F.col(key) == F.col("id")) & (F.col("version") == F.col("of"))).select(key, "version", text, "edges")
    kind = source.schema[key].dataType.simpleString()
    near = texts.mapInArrow(
        _surroundings(text, key), f"`{key}` {kind}, version long, at int, back boolean, here int, near array<struct<word:long,place:int>>"
    )
    near = near.groupBy(key, "version", "at", "back").agg(F.first("here").alias("here"), F.first("near").alias("near"))  # rows may repeat
    near = light(materialize(near, "surroundings"))
    others = near.select(F.struct(F.col(key).alias("id"), "version").alias("text"), F.col("at").alias("first_at"), "back", F.col("near").alias("first_near"))
    both = edges.withColumn("text", F.struct("first.id", "first.version"))
    both = both.join(near, [key, "version", "at", "back"]).join(others, ["text", "first_at", "back"])
    equal = F.zip_with("near", "first_near", lambda a, b: F.coalesce(a.word == b.word, F.lit(False)))
    more = F.coalesce(F.nullif(F.array_position(equal, False), F.lit(0)) - 1, F.size(equal)).cast("int")
    both = both.withColumn("more", F.when(_same_text(key), 0).otherwise(more))
    both = both.withColumn("place", F.coalesce(F.try_element_at("near", F.nullif(F.col("more"), F.lit(0))).place, "here"))
    of = lambda back, value: F.max(F.when(F.col("back") == back, F.col(value)))
    return (
        both.groupBy(*passages.columns)
        .agg(of(True, "more").alias("earlier"), of(False, "more").alias("later"), of(True, "place").alias("from"), of(False, "place").alias("to"))
        .withColumns({"start": F.col("start") - F.col("earlier"), "end": F.col("end") + F.col("later")})
        .select(*passages.columns, "from", "to")
    )


def cut_repeated_passages(docs: DataFrame, min_words: int = 12, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with repeated passages cut from all but the first document that holds them.

    All columns stay, with `text` shortened, and two follow, which replace those
    of the same names: n_cut_words, and `cuts`, the passages that were cut as an
    array of (start, end, first_doc), in characters of the old text, with the
    document that keeps the passage.  A passage is a run of at least `min_words`
    words that an earlier document, or an earlier part of the same one, also
    holds; a shorter cut is what is left of one beside another.  It is found if
    chunks inside it hold that many words, which of passages of fifty words all
    but about one in 2,500 do.  Words are split at ASCII white space and compare
    exactly.  Earlier means a smaller key, nulls first.  Null and empty texts and
    texts of rows without a key stay as they are, and so do rows that repeat both
    key and text.
    """
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(key, text, F.xxhash64(text).alias("version"))  # rows that repeat a key may differ in text
    repeated = source.mapInArrow(_digests(text, min_words), "digest long").groupBy("digest").count().where("count > 1")
    runs = source.mapInArrow(
        _runs(text, key, min_words, key_filter(repeated.select("digest"))),
        f"digest long, `{key}` {kind}, version long, start int, end int, last boolean",
    )
    runs = materialize(runs, "runs")
    place = F.struct(F.col(key).alias("id"), "version", "start")
    first = runs.groupBy("digest").agg(F.min(place).alias("first"))
    apart = F.col("start") >= F.col("first.start") + F.col("end") - F.col("start")
    again = runs.join(first, "digest").where(~F.coalesce(_same_text(key), F.lit(False)) | apart).drop("digest")

    # matches with the same text that lie equally far apart in both continue each other
    line = {"of": F.struct("first.id", "first.version"), "shift": F.col("first.start") - F.col("start")}
    again = again.repartition(key, "version").withColumns(line)
    order = Window.partitionBy(key, "version", *line).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    again = again.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    again = again.withColumn("passage", F.sum("opens").over(order))
    passages = again.groupBy(key, "version", *line, "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    whole = F.col("last") & (F.col("start") == 0)
    passages = materialize(passages.select(key, "version", "start", "end", "first", whole.alias("whole")), "passages")
    found = passages.where("whole").withColumns({"from": F.lit(0), "to": F.lit(_END)})
    found = found.union(_extended(passages.where("not whole"), source, key, text))

    # passages may overlap
    before = Window.partitionBy(key, "version").orderBy("start", F.desc("end"), "first").rowsBetween(Window.unboundedPreceding, -1)
    rest = lambda at, end: F.greatest(at, F.max(end).over(before))
    cuts = found.select(key, "version", rest("start", "end").alias("start"), "end", rest("from", "to").alias("from"), "to", "first.id")
    cuts = cuts.where("start < end").groupBy(key, "version").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_cut_words"),
        F.array_sort(F.collect_list(F.struct(F.col("from").alias("start"), F.col("to").alias("end"), F.col("id").alias("first_doc")))).alias("cuts"),
    )
    cuts = light(materialize(cuts, "cuts"))
    cut = lambda name: F.transform("cuts", lambda x: x[name])
    begins, ends = F.concat(F.array(F.lit(0)), cut("end")), F.concat(cut("start"), F.array(F.length(text)))
    kept = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(F.col(text), a + 1, b - a)), "")
    everything = F.array(F.struct(F.lit(0).alias("start"), F.length(text).alias("end"), F.get("cuts", F.lit(0)).first_doc.alias("first_doc")))
    return (
        numbered(docs, key, text)
        .withColumn("version", F.xxhash64(text))
        .join(cuts, [key, "version"], "left")
        .withColumns(
            {
                text: F.when(F.col("cuts").isNull(), F.col(text)).otherwise(kept),
                "n_cut_words": F.coalesce("n_cut_words", F.lit(0).cast("long")),
                "cuts": F.when(F.get("cuts", F.lit(0)).end == _END, everything).otherwise(F.col("cuts")),
            }
        )
        .select(*own_columns(docs, key, text, added=("n_cut_words", "cuts")))
    )
