"""Benchmark passages in documents, against looking every window up."""

from __future__ import annotations

import pytest

from clickstar.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.conftest import data_dir
from tests.llm.plain import ODD_TEXTS, made_up_texts, overlap


def rows_of(df):
    return sorted(map(tuple, df.select("doc_id", "n_words", "n_hit", "items").collect()), key=str)


def table(spark, rows, key="doc_id"):
    return spark.createDataFrame(rows, f"{key} long, text string")


def test_all_shared_windows_are_found(spark):
    items = made_up_texts(2, [40, 10, 9, 3, 1, 25], 60) + ["", None, "Same words here", "same WORDS, here!"]
    texts = made_up_texts(3, [200, 5, 1000, 60], 60)
    texts += [f"{texts[0]} {items[0]}, {texts[1]}", items[1], f"a {items[2]}. b", " ".join(items[5].split(" ")[3:13]), " ".join(items[5].split(" ")[3:12])]
    docs, items = list(enumerate(texts + ODD_TEXTS)), list(enumerate(items))
    assert rows_of(benchmark_overlap(table(spark, docs), table(spark, items, "item_id"))) == sorted(overlap(docs, items, 10), key=str)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_generated_tables(spark, sf):
    docs = spark.read.parquet(f"{data_dir(sf)}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir(sf)}/benchmark.parquet").select("item_id", "text")
    expected = overlap([tuple(x) for x in docs.collect()], [tuple(x) for x in items.collect()], 10)
    assert rows_of(benchmark_overlap(docs, items)) == sorted(expected, key=str)


def test_only_documents_with_passages_go(spark):
    item, clean = made_up_texts(4, [30, 50])
    rows = [(1, f"{clean} {item}", 1), (None, item, 4), (1, clean, 6), (2, clean, 2), (3, None, 3), (None, clean, 7), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit int")
    kept = drop_contaminated(docs, table(spark, [(1, item)], "item_id"))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[2:], key=str)


def test_empty_tables(spark):
    none, some = table(spark, []), table(spark, [(1, "a b c")])
    assert benchmark_overlap(none, some.toDF("item_id", "text")).count() == 0
    assert rows_of(benchmark_overlap(some, none.toDF("item_id", "text"))) == [(1, 3, 0, [])]
