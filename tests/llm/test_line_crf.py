"""The line field: messages against all labellings, and accuracy on documents it never saw."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstar.llm.line_crf import Chains, drop_low_quality, fit_line_field, score_quality
from tests.conftest import data_dir
from tests.llm.plain import ODD_TEXTS


def test_messages_against_all_labellings():
    chance = np.random.default_rng(1)
    text, score, stay = np.array([0, 1, 1, 1, 1, 3, 3]), chance.normal(size=7), np.array([0.7, -0.4])
    forward, backward = Chains(text).messages(score, stay)
    for of in (0, 1, 3):
        at = np.flatnonzero(text == of)
        good, total = np.zeros(len(at)), 0.0
        for states in product((0, 1), repeat=len(at)):
            kept = sum(stay[a] for a, b in zip(states[:-1], states[1:], strict=True) if a == b)
            weight = np.exp(score[at] @ states + kept)
            good += weight * np.array(states)
            total += weight
        assert 1 / (1 + np.exp(-(forward + backward)[at])) == pytest.approx(good / total)


def test_unseen_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = score_quality(docs, fit_line_field(docs, labels.where(~unseen)))
    found = scores.join(labels.where(unseen), "doc_id").where("quality is not null").select("score", "quality").toPandas()
    assert len(found) > 100
    good, bad = found.score[found.quality == 1], found.score[found.quality == 0]
    assert (good.to_numpy()[:, None] > bad.to_numpy()).mean() > 0.9
    assert ((found.score >= 0.3) == (found.quality == 1)).mean() > 0.85


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(k or None, x, "s") for k, x in enumerate(ODD_TEXTS)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1)], "doc_id long, quality int")
    field = fit_line_field(docs, labels)  # the only labelled text has no words
    full = [x for x in ODD_TEXTS if x and x.strip(" \n\t")]
    assert sorted(x.score for x in score_quality(docs, field).collect()) == [0.0] * (len(ODD_TEXTS) - len(full)) + [0.5] * len(full)
    kept = drop_low_quality(docs, field)
    assert kept.columns == docs.columns
    assert sorted(x.text for x in kept.collect()) == sorted(full)
    assert score_quality(docs.limit(0), field).count() == 0
