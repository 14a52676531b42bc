"""Shards: the schedule, equal texts together, and even loads."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from clickstar.llm.sharding import assign_shards, number_slots, schedule
from tests.conftest import data_dir
from tests.llm.plain import ODD_TEXTS


def test_schedule_takes_the_largest_first():
    assert schedule([(3, "a"), (7, "b"), (5, "c"), (4, "d"), (1, "e")], 2) == {"b": 0, "c": 1, "d": 1, "a": 0, "e": 1}


def test_shards_of_generated_documents(spark):
    for sf in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_dir(sf)}/documents.parquet")
        rows = number_slots(assign_shards(docs, 8)).collect()
        assert len(rows) == docs.count()
        loads, of_text, slots = Counter(), defaultdict(set), defaultdict(list)
        for x in rows:
            raw = (x.text or "").encode()
            assert (x.size, x.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
            loads[x.shard] += x.size
            of_text[x.text or ""].add(x.shard)
            slots[x.shard].append(x.slot)
        assert all(len(shards) == 1 for shards in of_text.values())
        assert all(sorted(x) == list(range(len(x))) for x in slots.values())
        groups = Counter()
        for x in rows:
            groups[x.text or ""] += x.size
        assert max(loads.values()) <= 1.01 * max(sum(loads.values()) / 8, max(groups.values()))


def test_odd_texts_clashing_names_and_empty_table(spark):
    schema = "doc_id long, text string, bytes int, shard string, part int, `a b` int"
    docs = spark.createDataFrame([(k or None, x, k, "s", k, None) for k, x in enumerate(ODD_TEXTS * 2)], schema)
    placed = number_slots(assign_shards(docs, 40))
    assert placed.columns == ["doc_id", "text", "bytes", "part", "a b", "size", "text_crc32", "shard", "slot"]
    assert sorted((x.bytes, x.part) for x in placed.collect()) == [(k, k) for k in range(2 * len(ODD_TEXTS))]
    assert number_slots(assign_shards(docs.limit(0), 40)).count() == 0
