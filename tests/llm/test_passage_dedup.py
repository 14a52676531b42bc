"""Repeated passages: found wherever they stand, cut once, and nothing else lost."""

from __future__ import annotations

import random

import pyarrow as pa

from clickstar.llm.passage_dedup import RULE, chunk_bounds, cut_repeated_passages
from clickstar.llm.words import run_keys, split_words
from tests.conftest import data_dir
from tests.llm.plain import ODD_TEXTS, made_up_texts

SCHEMA = "doc_id long, text string"


def test_an_insertion_changes_only_the_chunks_around_it():
    text, = made_up_texts(8, [600], 2000)
    words = text.split(" ")
    digests = []
    for changed in (text, " ".join([*words[:300], "inserted", *words[300:]]), f"before {text}"):
        found = split_words(pa.array([changed]), RULE)
        bounds = chunk_bounds(found)
        digests.append({*run_keys(found.key, bounds[:-1], bounds[1:]).tolist()})
    assert len(digests[0]) > 60
    assert len(digests[0] - digests[1]) <= 3
    assert len(digests[0] - digests[2]) <= 3


def test_passages_stay_in_the_first_document_only(spark):
    *own, passage = made_up_texts(9, [80, 120, 60, 200, 55], 5000)
    texts = [f"{own[0]} {passage} end", f"{own[1]} {passage}", f"{passage}\n{own[2]}", own[3], f"{own[3]}"]
    rows = {x.doc_id: x for x in cut_repeated_passages(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    assert rows[0].text == texts[0] and rows[3].text == texts[3] and not rows[0].cuts
    for k, rest in ((1, own[1]), (2, own[2])):
        assert rows[k].n_cut_words == 55
        assert {x.first_doc for x in rows[k].cuts} == {0}
        assert rows[k].text.strip() == rest
    assert rows[4].text == "" and rows[4].n_cut_words == 200


def test_cuts_and_rest_make_up_the_old_text(spark):
    for sf in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_dir(sf)}/documents.parquet").select("doc_id", "text")
        texts = {}
        for doc_id, text in docs.collect():
            texts.setdefault(doc_id, []).append(text)
        for row in cut_repeated_passages(docs).collect():
            if not row.cuts:
                assert row.text in texts[row.doc_id]
                continue
            def rest(old, cuts=row.cuts):
                ends = [0, *(x.end for x in cuts)]
                return "".join((old or "")[a:b] for a, b in zip(ends, [*(x.start for x in cuts), len(old or "")], strict=True))

            assert row.text in map(rest, texts[row.doc_id])


def test_short_pieces_of_other_texts_are_no_passage(spark):
    *own, mixed = made_up_texts(12, [150, 150, 150, 0], 3000)
    words = [x.split(" ") for x in own]
    mixed = " ".join(" ".join(words[k % 3][7 * k : 7 * k + 7]) for k in range(20))
    rows = cut_repeated_passages(spark.createDataFrame(list(enumerate([*own, mixed])), SCHEMA)).orderBy("doc_id").collect()
    assert [x.text for x in rows] == [*own, mixed]


def windows(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def test_cuts_equal_a_search_for_every_shared_run(spark):
    """What is cut stands in the document named, and no long run that an earlier text holds is left."""
    chance, parts = random.Random(3), made_up_texts(13, [*range(5, 105)], 900)
    texts = ["\n".join(chance.choices(parts, k=chance.randint(1, 6))) for _ in range(150)]
    rows = cut_repeated_passages(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).orderBy("doc_id").collect()
    seen: set[tuple[str, ...]] = set()
    for row, text in zip(rows, texts, strict=True):
        cuts, kept = row.cuts or [], []
        assert sum(len(text[x.start : x.end].split()) for x in cuts) == row.n_cut_words
        for x in cuts:
            assert " ".join(text[x.start : x.end].split()) in " ".join(texts[x.first_doc].split())
        for a, b in zip([0, *(x.end for x in cuts)], [*(x.start for x in cuts), len(text)], strict=True):
            kept.append(text[a:b].split())
        assert not any(windows(x, 50) & seen for x in kept)
        # the edges of a passage go with it
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            assert b.start >= a.end
        seen |= windows(text.split(), 50)
    assert sum(x.n_cut_words for x in rows) > 5000


def test_odd_texts_clashing_names_and_empty_table(spark):
    docs = spark.createDataFrame([(k or None, x, k, "v", [k]) for k, x in enumerate(ODD_TEXTS)], f"{SCHEMA}, start int, version string, cuts array<int>")
    cut = cut_repeated_passages(docs)
    assert cut.columns == ["doc_id", "text", "start", "version", "n_cut_words", "cuts"]
    assert sorted((x.start, x.text) for x in cut.collect() if x.text) == [(k, x) for k, x in enumerate(ODD_TEXTS) if x]
    assert cut_repeated_passages(docs.limit(0)).count() == 0
