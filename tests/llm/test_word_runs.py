"""Periodic runs equal those of trying every stretch and period, and only what they repeat goes."""

from __future__ import annotations

import random
import time

import pytest

from clickstar.llm.queries import summarize_runs
from clickstar.llm.word_runs import collapse_runs, periodic_runs
from tests.llm.plain import ODD_TEXTS, SPACED, edited, made_up_texts, sha256

SCHEMA = "doc_id long, text string"


def plain_runs(words: list, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    out = []
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // times + 1):
            end = start + period
            if start and words[start - 1] == words[end - 1]:
                continue
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            whole = words[start:end]
            if len(whole) >= max(least, times * period) and all(whole[p:] != whole[:-p] for p in range(1, period)):
                out.append((start, len(whole), period))
    return out


@pytest.mark.parametrize(("least", "times"), [(6, 4), (1, 2), (5, 3)])
def test_runs_of_random_words(least, times):
    chance = random.Random(least)
    for _ in range(1500):
        words = chance.choices(range(chance.choice([1, 2, 2, 3])), k=chance.randint(0, 40))
        assert periodic_runs(words, least, times) == plain_runs(words, least, times)


def repetitive(seed: int) -> str:
    """An invented text that repeats stretches of itself, some of them with edits."""
    chance, parts = random.Random(seed), made_up_texts(seed, [5, 30, 3, 1, 12, 2, 40], 12)
    return "\n".join(edited(x, 1, seed) if chance.random() < 0.3 else " ".join([x] * chance.randint(1, 8)) for x in parts)


def test_texts_keep_one_period(spark):
    texts = [*ODD_TEXTS, *map(repetitive, range(40)), "a b " * 3 + "a", "x " * 5, "x " * 6, " Ab ab\tAb ab Ab ab\nAb ab Ab"]
    found = collapse_runs(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert sum(len(x.runs) for x in found) > 40
    for row in found:
        words = SPACED.findall(texts[row.doc_id] or "")
        runs = plain_runs(words)
        assert [tuple(x) for x in row.runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(x for k, x in enumerate(words) if k not in gone)
        assert row.text == (None if texts[row.doc_id] is None else kept)


def test_summary_names_the_run_that_repeats_most(spark):
    texts = [None, "", "one two", "a " * 8 + "b " + "c d " * 8 + "e " + "f " * 8]
    rows = [tuple(x) for x in summarize_runs(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).orderBy("doc_id").collect()]
    none = (0, None, None, None, None, sha256(""))
    assert rows == [
        (0, *none, sha256("")),
        (1, *none, sha256("")),
        (2, *none, sha256("one two")),
        (3, 3, 0, 8, 1, 8000, sha256("0,8,1\n9,16,2\n26,8,1\n"), sha256("a b c d e f")),
    ]


def test_clashing_names_empty_table_and_a_very_long_text(spark):
    docs = spark.createDataFrame([("v", 7, "a b " * 9, 1)], "runs string, start int, text string, period int")
    found = collapse_runs(docs)
    assert found.columns == ["start", "text", "period", "runs"]
    assert found.first().text == "a b" and found.first().start == 7
    assert collapse_runs(docs.limit(0)).count() == 0
    long = spark.createDataFrame([(1, "word " * 300_000)], SCHEMA)
    begin = time.monotonic()
    assert [tuple(x) for x in collapse_runs(long).first().runs] == [(0, 300_000, 1)]
    assert time.monotonic() - begin < 60
