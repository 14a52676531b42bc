"""Benchmark decontamination by winnowing.

Of every window of consecutive words only the smallest hash among its k-word
runs is looked up.  A text that shares a window with a benchmark item has the
same smallest hash there, so no shared window is missed, and few hashes need to
be compared.  Hits are then extended: a window counts only if all of its words
equal the item's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.tables import key_filter, light, may_hold, own_columns, stored_rows
from clickstar.llm.words import NOT_ALPHANUMERIC, WordRule, Words, grams, grams_at, sequence_key, slices, split_words
from clickstar.sources.store import materialize

RULE = WordRule(NOT_ALPHANUMERIC, lower=True)

#: Words in the runs that are hashed; shorter than any window.
RUN = 5


def _smallest(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of every window of a text, and the index of its first word."""
    keys, at = grams(words, RUN)
    run = np.full(len(words.key), np.iinfo(np.uint64).max, np.uint64)
    run[at] = keys
    count = len(run) - window + 1
    if count <= 0:
        return keys[:0], at[:0]
    least = run[:count].copy()
    for k in range(1, window - RUN + 1):
        np.minimum(least, run[k : k + count], out=least)
    at = np.flatnonzero(words.text[:count] == words.text[window - 1 :])
    return least[at], at


def _items(window: int, key: str, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words = split_words(part.column(text), RULE)
            print_, at = _smallest(words, window)
            short = np.flatnonzero((words.count > 0) & (words.count < window))
            whole = [sequence_key(words.key[words.first[k] : words.first[k + 1]]) for k in short]
            item = np.concatenate([words.text[at], short]).astype(np.int64)
            prints = np.concatenate([print_, np.array(whole, np.uint64)]).view(np.int64)
            keys = np.concatenate([grams_at(words, at, window), np.array(whole, np.uint64)]).view(np.int64)
            length = np.concatenate([np.full(len(at), window), words.count[short]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(key).take(pa.array(item)), pa.array(prints), pa.array(keys), pa.array(length)],
                ["item_id", "fingerprint", "passage", "length"],
            )

    return run


def _documents(window: int, short: list[int], known: Broadcast, key: str, text: str):
    kind = pa.list_(pa.struct([("fingerprint", pa.int64()), ("passage", pa.int64()), ("start", pa.int32()), ("length", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words = split_words(part.column(text), RULE)
            prints, at = _smallest(words, window)
            hit = may_hold(known.value, prints)
            found = [(prints[hit], grams_at(words, at[hit], window), at[hit], window)]
            for n in short:
                keys, at = grams(words, n)
                hit = may_hold(known.value, keys)
                found.append((keys[hit], keys[hit], at[hit], n))
            at = np.concatenate([x[2] for x in found])
            order = np.argsort(at, kind="stable")
            at = at[order]
            fields = [
                np.concatenate([x[0] for x in found])[order].view(np.int64),
                np.concatenate([x[1] for x in found])[order].view(np.int64),
                (at - words.first[words.text[at]]).astype(np.int32),
                np.concatenate([np.full(len(x[2]), x[3], np.int32) for x in found])[order],
            ]
            offsets = np.searchsorted(at, words.first).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(x) for x in fields], fields=list(kind.value_type))
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.array(words.count), pa.ListArray.from_arrays(pa.array(offsets), values)],
                [key, "n_words", "found"],
            )

    return run


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
) -> DataFrame:
    """How much of each document is copied from benchmark items.

    Returns one row per row of `docs`: (key, n_words, n_hit, items).  A window is
    `window` consecutive words of an item; an item with fewer words is a single
    window.  `n_hit` counts the document's words inside any occurrence of a
    window, `items` lists the items with such windows, sorted as strings.  Words
    are runs of letters, digits and non-ASCII characters, and A-Z count as a-z.
    Null and empty texts have no words.  An item without an id marks words but is
    not listed.
    """
    id_type = items.schema[item_key].dataType.simpleString()
    passages = materialize(
        items.select(item_key, "text").mapInArrow(
            _items(window, item_key, "text"), f"item_id {id_type}, fingerprint long, passage long, length int"
        ).distinct(),
        "passages",
    )
    known = key_filter(passages.select("fingerprint"))
    short = [r.length for r in passages.where(F.col("length") < window).select("length").distinct().collect()]

    found = docs.select(key, text).mapInArrow(
        _documents(window, short, known, key, text),
        f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, "
        "found array<struct<fingerprint:long,passage:long,start:int,length:int>>",
    )
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    hits = found.where("size(found) > 0").select("row", F.inline("found")).join(light(passages.drop("length")), ["fingerprint", "passage"])
    spans = F.array_sort(F.collect_set(F.struct("start", "length")))
    hits = hits.groupBy("row").agg(spans.alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    hits = hits.select(
        "row",
        F.sort_array("items").alias("items"),
        F.aggregate(
            "spans",
            F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
            lambda seen, span: F.struct(
                F.greatest(seen.end, span.start + span.length).alias("end"),
                (seen.words + F.greatest(F.lit(0), span.start + span.length - F.greatest(seen.end, span.start))).alias("words"),
            ),
        ).words.alias("n_hit"),
    )
    return found.join(hits, "row", "left").select(
        key,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Rows whose text shares no window with a benchmark item; columns stay as they are.

    Rows without words stay.  Each row is judged by its own text, whatever its doc_id.
    """
    rows = stored_rows(docs, "text")
    hit = benchmark_overlap(rows, items, window, key="id").where("n_hit > 0").select("id")
    return rows.join(light(materialize(hit, "contaminated")), "id", "left_anti").select(*own_columns(docs, "text"))
