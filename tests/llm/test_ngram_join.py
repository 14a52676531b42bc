"""Near copies: the join's links and components against comparing all pairs."""

from __future__ import annotations

from time import perf_counter

import numpy as np
import pytest

from clickstar.llm import tables
from clickstar.llm.ngram_join import drop_near_duplicates, join_cluster, similar_documents
from tests.conftest import data_dir
from tests.llm.plain import ODD_TEXTS, edited, made_up_texts, similar

SCHEMA = "doc_id long, text string"


def rows_of(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def copies():
    """Texts of 1 to 3,000 words, each with copies that lie on both sides of the thresholds."""
    texts = []
    for k, text in enumerate(made_up_texts(1, [1, 2, 3, 4, 5, 6, 9, 14, 25, 25, 40, 70, 120, 200, 350, 600, 1000, 3000])):
        size = len(text.split(" "))
        texts += [text, text.upper() if text.isascii() else text, *(edited(text, max(1, round(size * x)), k) for x in (0.005, 0.015, 0.02, 0.03, 0.045, 0.06))]
    texts += ODD_TEXTS
    return [(7 * k % 1009, text) for k, text in enumerate(texts)]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_every_link_is_found(spark, copies, n, percent):
    assert rows_of(similar_documents(spark.createDataFrame(copies, SCHEMA), n, percent)) == sorted(similar(copies, n, percent))


def test_tables_with_repeated_and_null_rows(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").where("doc_id is not null").select("doc_id", "text")
    assert rows_of(similar_documents(docs, 3, 90)) == sorted(similar([tuple(x) for x in docs.collect()], 3, 90))


def test_rows_without_a_key_link_others(spark):
    text, other = made_up_texts(21, [300, 40], 3000)
    near, far = edited(text, 4, 1), edited(edited(text, 4, 1), 4, 2)
    docs = [(1, text), (None, near), (3, far), (None, other), (None, other), (8, None)]
    assert [x[3] for x in similar([(k, x[1]) for k, x in enumerate(docs[:3])], 3, 90)] == [1, 2, 1]  # the middle one alone holds them together
    found = similar_documents(spark.createDataFrame(docs, SCHEMA), 3, 90).collect()
    assert {x.component_id for x in found if x.n_shingles > 100} == {1}
    assert sorted(x.n_links for x in found if x.n_shingles > 100) == [1, 1, 2]
    assert [(x.component_id, x.n_links) for x in found if 0 < x.n_shingles < 100] == [(None, 1)] * 2


def test_blocks_of_a_large_cluster_find_the_same_links():
    chance = np.random.default_rng(3)
    base = np.arange(60, dtype=np.uint64)
    sets = [np.sort(chance.choice(base, 54, replace=False)) for _ in range(60)]
    links = {(k, int(x)) for k, others in join_cluster(sets, np.arange(60), np.arange(60), 80) for x in others}
    assert links == {(a, b) for a in range(60) for b in range(60) if a != b and 100 * len(both := {*sets[a]} & {*sets[b]}) >= 80 * (108 - len(both))}
    halves = np.arange(30), np.arange(30, 60)
    across = {(k, int(x)) for k, others in join_cluster(sets, *halves, 80) for x in others}
    assert across == {(a, b) for a, b in links if a < 30 <= b}


def test_a_large_cluster_is_joined_within_seconds():
    chance = np.random.default_rng(4)
    base, rest = np.arange(400, dtype=np.uint64), np.arange(400, 10**6, dtype=np.uint64)
    sizes = chance.integers(0, 80, 1500)
    sets = [np.sort(np.concatenate([chance.choice(base, 400 - k, replace=False), chance.choice(rest, k)])) for k in sizes]
    begin = perf_counter()
    links = {k: {*others.tolist()} for k, others in join_cluster(sets, np.arange(1500), np.arange(1500), 80)}
    assert perf_counter() - begin < 6
    for k in range(0, 1500, 100):
        both = np.array([len(np.intersect1d(sets[k], x)) for x in sets])
        size = np.array([len(x) for x in sets])
        assert links.get(k, set()) == {*np.flatnonzero(100 * both >= 80 * (size + len(sets[k]) - both)).tolist()} - {k}


def test_documents_are_not_shuffled_to_drop_many_copies(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 40)
    texts = made_up_texts(8, [30] * 300)
    docs = [(k, text) for k, text in enumerate(texts + [edited(x, 1, k) for k, x in enumerate(texts[:100])] + texts[:100])]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = drop_near_duplicates(spark.createDataFrame(docs, SCHEMA).repartition(4), 3, 70)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()
        assert rows_of(kept) == sorted(docs[k] for k in {x[2] for x in similar(docs, 3, 70)})
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_one_of_each_group_stays_with_all_columns(spark):
    text, other, rest, last = made_up_texts(5, [40, 40, 40, 40])
    rows = [(2, text, "x", 1), (1, text.replace(" ", "  "), "y", 2), (3, other, "z", 3), (4, None, None, None), (5, None, "", 5)]
    copies = [(None, text, "n", 6), (1, text, "repeated", 7)]
    alone = [(None, rest, "m", 8), (2, last, "other text, same doc_id", 9)]
    docs = spark.createDataFrame(rows + copies + alone, "doc_id long, text string, component string, set_id int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:] + alone, key=str)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
