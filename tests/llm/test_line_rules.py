"""Rule measures against plain Python, and the verdict on documents full of shared lines."""

from __future__ import annotations

import pytest

from clickstar.llm.line_rules import BASE, judge_documents
from tests.conftest import data_dir
from tests.llm.plain import ODD_TEXTS, made_up_texts, measures


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_measures_of_generated_tables(spark, sf):
    docs = spark.read.parquet(f"{data_dir(sf)}/documents.parquet")
    expected = [(doc_id, *measures(text)) for doc_id, text in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, judge_documents(docs).select("doc_id", *BASE).collect()), key=str) == sorted(expected, key=str)


def test_measures_of_odd_texts(spark):
    texts = ODD_TEXTS + ["a\na\n a\nb\r\nb\r\nb", "a b c d e a b c d e", "# *$\n%&|\n<>", "w w w w w w w"]
    docs = spark.createDataFrame([(k, x, None) for k, x in enumerate(texts)], "doc_id long, text string, source string")
    found = {x.doc_id: x for x in judge_documents(docs).collect()}
    for k, text in enumerate(texts):
        assert tuple(found[k][c] for c in BASE) == measures(text)
        n_words, *_, n_repeat = measures(text)
        assert found[k].base_failed == (n_words < 10 or 100 * n_repeat > 20 * n_words)


def test_lines_common_to_a_host_are_taken_out(spark):
    menu = "home news about us contact imprint privacy terms and conditions apply"  # made up
    own = made_up_texts(6, [12] * 8, 2000)
    rows = [(k, f"{menu}\n{text}\n{menu.upper()}", "a") for k, text in enumerate(own[:4])]
    rows += [(4, f"{own[4]}\n{own[5]}\n{own[6]}\n{menu}", "a"), (5, f"{menu}\n{own[7]}", "b"), (6, f"{menu}", None)]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=3)
    removed = {x.doc_id: (x.n_removed_words, x.kept) for x in found.collect()}
    assert removed[0] == (22, False)
    assert removed[4] == (11, True)  # it has enough other lines
    assert removed[5] == (0, True)  # no menu on that host
    assert removed[6] == (0, True)


def test_texts_come_without_common_lines(spark):
    menu = "home news about us contact"  # made up
    own = made_up_texts(8, [12] * 12, 2000)
    rows = [f"{menu}\n\n {a}\r\n{menu.upper()}  \n{b}\n" for a, b in zip(own[:6], own[6:], strict=True)] + [menu, f"{menu}\n{menu}", None, "", "\n\n"]
    docs = spark.createDataFrame([(k, x, "a") for k, x in enumerate(rows)], "doc_id long, text string, source string")
    found = [x.text for x in judge_documents(docs).orderBy("doc_id").collect()]
    assert found == [f"\n {a}\r\n{b}\n" for a, b in zip(own[:6], own[6:], strict=True)] + ["", "", None, "", "\n\n"]


def test_the_limit_follows_the_number_of_different_texts(spark):
    menu = "home news about us contact imprint privacy terms and conditions apply"  # made up
    texts = made_up_texts(7, [15] * 240, 5000)
    rows = [(f"{menu}\n{x}", "small") for x in texts[:20]]
    rows += [(f"{menu}\n{x}" if k < 20 else x, "large") for k, x in enumerate(texts[20:])]
    rows += [(texts[0], "copies")] * 150 + [(x, "copies") for x in texts[1:20]]
    docs = spark.createDataFrame([(k, *x) for k, x in enumerate(rows)], "doc_id long, text string, source string")
    found = [x.n_removed_words for x in judge_documents(docs).orderBy("doc_id").collect()]
    assert found[:20] == [11] * 20  # on every page
    assert found[20:240] == [0] * 220  # on one page in eleven
    assert found[240:] == [0] * 169  # one text, however often it was copied


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
