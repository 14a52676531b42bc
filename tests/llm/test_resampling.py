"""Importance resampling: every figure equals that of a plain computation, and the drawn texts resemble the target."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

from clickstar.llm.resampling import draw_resembling, feature_buckets, score_resemblance
from tests.conftest import data_dir
from tests.llm.plain import LETTERS, ODD_TEXTS, lower, made_up_texts, sha256

SCHEMA = "doc_id long, text string"


def runs(text: str | None) -> list[str]:
    words = LETTERS.findall(lower(text))
    return [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def plainly(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    """(doc_id, n_words, n_features, weight, score, rank) of each (doc_id, text), in order of doc_id."""
    bucket = lambda x: zlib.crc32(x.encode()) % 10000
    own = [[*map(bucket, runs(text))] for _, text in docs]
    corpus, wanted = Counter(b for x in own for b in x), Counter(bucket(x) for text in target for x in runs(text))
    S, T = corpus.total() + 10000, wanted.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * S / ((corpus[b] + 1) * T)))
    out = []
    for (doc_id, text), found in zip(docs, own, strict=True):
        chance = (int(sha256(f"42:{doc_id}")[:8], 16) + 0.5) / 4294967296
        weight = sum(map(gain, found))
        out.append([doc_id, len(LETTERS.findall(lower(text))), len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None])
    long = sorted((x for x in out if x[1] >= 20), key=lambda x: (-x[4], x[0]))
    for rank, row in enumerate(long[: len(long) * 5 // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out))


def test_equals_the_plain_computation(spark):
    source = data_dir("sf0.001")
    docs, items = (spark.read.parquet(f"{source}/{x}.parquet") for x in ("documents", "benchmark"))
    rows = [tuple(x) for x in docs.select("doc_id", "text").collect()]
    found = score_resemblance(docs, items)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    expected = plainly(rows, [x.text for x in items.collect()])
    assert sum(x[5] is not None for x in expected) >= 5
    assert sorted(map(tuple, found.collect()), key=lambda x: x[0]) == expected


def test_features_are_all_runs_of_up_to_three_words():
    for text in [*ODD_TEXTS, "a-b_c  D\n1.5", "one", "one two", "one two three", *made_up_texts(3, [200, 5])]:
        words, found = feature_buckets((text or "").encode())
        assert words == len(re.findall(LETTERS, lower(text)))
        assert Counter(found.tolist()) == Counter(zlib.crc32(x.encode()) % 10000 for x in runs(text))


def test_draws_whole_rows_that_resemble_the_target(spark):
    ours, theirs = made_up_texts(5, [60] * 100, 400), made_up_texts(6, [60] * 300, 400)
    docs = spark.createDataFrame([(k, x, k, "v") for k, x in enumerate(ours[:40] + theirs)], f"{SCHEMA}, id int, rank string")
    drawn = draw_resembling(docs, spark.createDataFrame([(x,) for x in ours[40:]], "text string"), percent=10)
    assert drawn.columns == docs.columns
    rows = drawn.collect()
    assert len(rows) == 34 and sum(x.doc_id < 40 for x in rows) >= 33
    assert all(x.id == x.doc_id and x.rank == "v" for x in rows)


def test_odd_texts_repeated_rows_and_empty_tables(spark):
    rows = [(k or None, x) for k, x in enumerate(ODD_TEXTS)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    target = spark.createDataFrame([(None,), ("",)], "text string")
    found = score_resemblance(docs, target, least_words=1, percent=100).collect()
    assert len(found) == len(rows)
    assert sorted(x["rank"] for x in found if x.n_words) == [*range(1, sum(x.n_words > 0 for x in found) + 1)]
    assert all(x.weight == 0 for x in found if not x.n_words)
    assert score_resemblance(docs.limit(0), target).count() == 0
    assert draw_resembling(docs.limit(0), target).count() == 0
