"""Token counts of lines add up to those of whole texts, and crossing tokens go where most of them lies."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from clickstar.llm.token_counts import count_section_tokens, encode_text, load_encoding, tokens_per_span
from tests.conftest import data_dir
from tests.llm.plain import ODD_TEXTS


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_crossing_tokens():
    # tokens 0-3, 3-7, 7-8 and 8-20; sections 0-4, 4-6, 6-9, 9-10 and 10-20
    assert tokens_per_span(np.array([3, 7, 8, 20]), np.array([4, 6, 9, 10, 20])).tolist() == [1, 1, 1, 0, 1]
    assert tokens_per_span(np.array([4]), np.array([2, 4])).tolist() == [1, 0]  # the earlier of two equal parts


def test_lines_add_up_to_the_text(spark, ranks):
    encoding, _ = load_encoding(ranks)
    texts = ODD_TEXTS + ["a\n\n\nb", "no end\n", "<|endoftext|>", "\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.union(spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").selectExpr("doc_id + 100000", "text"))
    found = defaultdict(list)
    for x in count_section_tokens(docs, ranks).collect():
        found[x.doc_id].append(x)
    for doc_id, text in docs.collect():
        lines = sorted(found[doc_id], key=lambda x: x.section)
        assert all(text[x.start : x.end].find("\n") == x.end - x.start - 1 for x in lines[:-1])
        assert "".join(text[x.start : x.end] for x in lines) == (text or "")
        assert sum(x.n_tokens for x in lines) == len(encoding.encode_ordinary(text or ""))


def test_empty_table(spark, ranks):
    assert count_section_tokens(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0


def test_white_space_apart_gives_the_same_tokens(ranks):
    encoding, chance = load_encoding(ranks)[0], random.Random(2)
    for _ in range(3000):
        text = "".join(chance.choices(["a", "bc", ".", " ", " ", " ", "\n", "\t", "\u2003", "\x1c", "é", "7"], k=chance.randint(0, 30)))
        assert encode_text(ranks, text, chance.randint(2, 4)).tolist() == encoding.encode_ordinary(text)


def test_very_long_runs_of_one_sign(spark, ranks):
    texts = [" " * 3_000_000 + "a", "\n " * 50_000 + "\t" * 2_000_000, "." * 1_000_000]
    rows = count_section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks)
    assert dict(map(tuple, rows.groupBy("doc_id").agg({"end": "max"}).collect())) == dict(enumerate(map(len, texts)))


def test_tokens_of_a_line_are_those_with_most_bytes_in_it(spark, ranks):
    """Every token's bytes are dealt out one by one."""
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text").limit(60)
    encoding, expected = load_encoding(ranks)[0], {}
    for doc_id, text in docs.collect():
        line_of = [k for k, line in enumerate((text or "").encode().splitlines(keepends=True)) for _ in line]
        at = 0
        for token in encoding.encode_ordinary(text or ""):
            lines = line_of[at : (at := at + len(encoding.decode_single_token_bytes(token)))]
            owner = min({*lines}, key=lambda x: (-lines.count(x), x))
            expected[doc_id, owner] = expected.get((doc_id, owner), 0) + 1
    found = {(x.doc_id, x.section): x.n_tokens for x in count_section_tokens(docs, ranks).collect() if x.n_tokens}
    assert found == expected
