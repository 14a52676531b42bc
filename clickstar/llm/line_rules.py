"""Quality rules for documents, with the frequency of their lines across documents.

Lines that many documents of one host share are menus, notices and other
boilerplate.  Each document's normalised lines are hashed, the documents that
hold a line are counted per host, lines in too large a share of them are taken
out, and a document that loses most of its words is rejected.  Copies of a text
count as one document, so a text is no boilerplate for being copied.  Rules that
look at a single document come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.tables import light
from clickstar.llm.words import (
    WHITESPACE,
    WordRule,
    distinct_per_text,
    grams,
    mixed,
    repeated,
    slices,
    span_keys,
    span_sums,
    split_lines,
    split_words,
)
from clickstar.sources.store import materialize

EXACT = WordRule(WHITESPACE, lower=False)
FOLDED = WordRule(WHITESPACE, lower=True)
SYMBOLS = b"#*$%&|<>"

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measures(text: str, host: str):
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    opens = (np.arange(256) & 0xC0) != 0x80  # the first byte of a character
    line = pa.struct([("line", pa.int64()), ("words", pa.int32()), ("place", pa.int32()), ("again", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words = split_words(part.column(text), EXACT)
            lines, count = split_lines(words), part.num_rows
            total = lambda values: np.bincount(words.text, values, count).astype(np.int64)
            same = np.bincount(lines.text, minlength=count) - distinct_per_text(
                lines.text, span_keys(words.data, lines.start, lines.end, EXACT), count
            )
            keys, at = grams(words, 5)
            at = at[repeated(words.text[at], keys)]
            cover = np.zeros(len(words.key) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + 5, -1)
            base = [
                words.count,
                total(span_sums(opens[words.data], words.start, words.end)),
                span_sums(symbol[words.data], words.offset[:-1], words.offset[1:]),
                same,
                total(np.cumsum(cover)[:-1] > 0),
            ]
            # a line's key: its words in order, whatever their case and spacing
            place = np.arange(len(words.key)) - np.repeat(lines.first[:-1], np.diff(lines.first))
            folded = span_keys(words.data, words.start, words.end, FOLDED)
            folded = mixed(folded + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            key = np.add.reduceat(folded, lines.first[:-1]) if len(folded) else folded
            again = np.ones(len(key), bool)
            again[np.unique(mixed(key + lines.text.astype(np.uint64)), return_index=True)[1]] = False
            place = span_sums(words.data == 10, words.offset[lines.text], lines.start)
            offsets = np.searchsorted(lines.text, np.arange(count + 1)).astype(np.int32)
            values = [key.view(np.int64), np.diff(lines.first).astype(np.int32), place.astype(np.int32), again]
            values = pa.StructArray.from_arrays([*map(pa.array, values)], fields=list(line))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *map(pa.array, base), pa.ListArray.from_arrays(pa.array(offsets), values)],
                [*part.schema.names, *BASE, "lines"],
            )

    return run


def _without_lines(text: Column, places: Column) -> Column:
    """A text without the lines at the given places, which count from 0."""
    rest = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    kept = F.transform(F.array(F.split(text, "\n")), lambda lines: F.transform(rest(lines), lambda k: F.get(lines, k)))
    return F.array_join(F.get(kept, F.lit(0)), "\n")


def judge_documents(
    docs: DataFrame,
    max_share: float = 0.1,
    max_documents: int = 5,
    max_removed: float = 0.5,
    min_words: int = 10,
    max_repeated: float = 0.2,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Measures, a verdict and the text without common lines for every row of `docs`.

    Returns the key, n_words, word_chars (code points in words), n_symbols
    (characters of `#*$%&|<>`), n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in five-word runs that the text repeats), base_failed
    (fewer than `min_words` words, or more than `max_repeated` of them repeated),
    n_removed_words (words on lines common to the host) and kept: not
    base_failed, and at most `max_removed` of the words removed.  `text` follows,
    without the lines common to the host.  A line is
    common if more than `max_share` of the host's different texts hold it, and
    more than `max_documents` of them.  Lines compare by their words, A-Z as a-z.
    Null and empty texts have no words, fail and stay as they are.  Documents with a null host
    share one host.
    """
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    measured = docs.select(key, host, F.xxhash64(text).alias("version"), text).mapInArrow(
        _measures(text, host),
        f"`{key}` {kinds[key]}, `{host}` {kinds[host]}, version long, `{text}` string, {', '.join(c + ' long' for c in BASE)}, "
        "lines array<struct<line:long,words:int,place:int,again:boolean>>",
    )
    measured = materialize(measured.withColumn("row", F.monotonically_increasing_id()), "lines")
    texts = measured.groupBy(F.col(host).alias("of_host"), "version").agg(F.min("row").alias("row"))
    texts = materialize(texts, "texts")
    sizes = light(materialize(texts.groupBy("of_host").agg(F.count("*").alias("size")), "hosts"))
    listed = lambda rows: rows.select("row", F.col(host).alias("host"), F.inline("lines"))
    common = listed(measured.join(light(texts.select("row")), "row", "left_semi")).where("not again").groupBy("host", "line")
    common = common.agg(F.count("*").alias("documents")).where(F.col("documents") > max_documents)
    common = common.join(sizes, F.col("host").eqNullSafe(F.col("of_host")))
    common = common.where(F.col("documents") > F.lit(max_share).cast("decimal(9,6)") * F.col("size"))
    common = light(materialize(common.select(F.col("host").alias("of_host"), F.col("line").alias("of_line")), "common-lines"))
    lines = listed(measured)
    removed = lines.join(common, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("line") == F.col("of_line")))
    removed = removed.groupBy("row").agg(F.sum("words").alias("n_removed_words"), F.collect_list("place").alias("places"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.lit(max_repeated).cast("decimal(9,6)") * F.col("n_words"))
    return (
        measured.drop("lines")
        .join(removed, "row", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0).cast("long")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_removed_words") <= max_removed * F.col("n_words")))
        .withColumn(text, F.when(F.col("places").isNull(), F.col(text)).otherwise(_without_lines(F.col(text), F.col("places"))))
        .select(key, *BASE, "base_failed", "kept", "n_removed_words", text)
    )
