"""Source mixing: targets by hand, and what the systematic sample promises about every row and source."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from clickstar.llm.mixing import mix_sources, sample_mix, source_targets
from tests.conftest import data_dir
from tests.llm.plain import ODD_TEXTS, SPACED


def level(sizes, weights, most):
    """Targets by sharing out again and again what the capped sources leave."""
    names = sorted(sizes, key=lambda x: (x is None, (x or "").encode()))
    weight = {x: weights[k % len(weights)] for k, x in enumerate(names)}
    capped, targets = set(), {}
    while True:
        left = sum(sizes.values()) - sum(most * sizes[x] for x in capped)
        open_ = [x for x in names if x not in capped]
        targets = {x: most * sizes[x] if x in capped else left * weight[x] / sum(weight[y] for y in open_) for x in names}
        over = {x for x in open_ if targets[x] > most * sizes[x]}
        if not over:
            return targets
        capped |= over


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100}, {"B": 5, "a": 1000, "c": 10, None: 300}, {"x": 1, "y": 1, "z": 10_000, "": 50}, {"a": 7}, {"a": 0, "b": 9}])
def test_targets(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 3)
    assert {x.source: x.target for x in found.collect()} == pytest.approx(level(sizes, (5, 2, 1), 3))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sources_come_near_their_targets(spark, sf):
    docs = spark.read.parquet(f"{data_dir(sf)}/documents.parquet")
    rows = mix_sources(docs, (5, 2, 1)).collect()
    assert len(rows) == docs.count()
    sizes, taken, targets = Counter(), Counter(), {}
    for x in rows:
        assert x.size == len(SPACED.findall(x.text or ""))
        assert x.copies in {int(x.target / x.source_size), -int(-x.target // x.source_size)} if x.source_size else x.copies == 0
        assert x.copies <= 3
        sizes[x.source] += x.size
        taken[x.source] += x.copies * x.size
        targets[x.source] = x.target
    assert targets == pytest.approx(level(sizes, (5, 2, 1), 3))
    for source, target in targets.items():
        longest = max(x.size for x in rows if x.source == source)
        assert abs(taken[source] - target) <= max(2 * longest, 0.03 * target)


def test_the_mix_can_be_repeated_and_keeps_all_columns(spark):
    docs = spark.createDataFrame(
        [(k, f"{'w ' * (k % 9)}", "ab"[k % 2] if k % 7 else None, k, f"s{k}", "p") for k in range(300)],
        "doc_id long, text string, source string, size int, `copies` string, `odd.name` string",
    )
    first, second = sample_mix(docs, (1, 3)), sample_mix(docs.repartition(5), (1, 3))
    assert first.columns == docs.columns
    count = Counter(map(tuple, first.collect()))
    assert count == Counter(map(tuple, second.collect()))
    assert {*count} <= {*map(tuple, docs.collect())}
    copies = {x.doc_id: x.copies for x in mix_sources(docs, (1, 3)).collect()}
    assert {x[0]: n for x, n in count.items()} == {k: n for k, n in copies.items() if n}


def test_odd_texts_and_empty_table(spark):
    schema = "doc_id long, text string, source string"
    docs = spark.createDataFrame([(k or None, x, None if k % 2 else "") for k, x in enumerate(ODD_TEXTS)], schema)
    by_source = defaultdict(set)
    for x in mix_sources(docs, (5, 2, 1)).collect():
        by_source[x.source].add(x.source_size)
    assert {*by_source} == {None, ""}
    assert mix_sources(spark.createDataFrame([], schema), (5, 2, 1)).count() == 0
    assert mix_sources(spark.createDataFrame([(1, None, "a"), (2, " ", None)], schema), (5, 2)).agg({"copies": "sum"}).first()[0] == 0
