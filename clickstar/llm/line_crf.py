"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The field weighs what the line and its neighbours
look like and how well a state goes with the state of the line before.  The
forward-backward recursion gives each line's probability of being good, and
their mean, weighted by line length, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import (
    WHITESPACE,
    Lines,
    WordRule,
    Words,
    grams,
    repeated,
    slices,
    span_keys,
    span_sums,
    split_lines,
    split_words,
)
from clickstar.sources.store import materialize

RULE = WordRule(WHITESPACE, lower=True)

#: Labelled documents that a field is trained on, at most; they are chosen by the hash of their ids.
TRAINING_DOCUMENTS = 4000
#: Longer documents are left out of training (not of scoring), so that the sample's size is bounded.
TRAINING_LINES = 400

_CLASSES = {
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digit": b"0123456789",
    "sign": b"#*$%&<>{}[]\\^~=_+@",
    "bar": b"|",
    "mark": b"!?",
    "stop": b".,;:",
}


def line_features(words: Words, lines: Lines) -> np.ndarray:
    """What each line looks like, and the same of the lines before and after it."""
    size = np.maximum(lines.end - lines.start, 1)
    count = np.diff(lines.first)
    byte = np.arange(256)
    columns = [np.log1p(count), np.log1p(size / count), np.log1p(size)]
    for chars in _CLASSES.values():
        columns.append(span_sums(np.isin(byte, list(chars))[words.data], lines.start, lines.end) / size)
    columns.append(repeated(lines.text, span_keys(words.data, lines.start, lines.end, RULE)))
    for n in (1, 3):
        keys, at = grams(words, n)
        again = np.zeros(len(words.key), np.int64)
        again[at] = repeated(words.text[at], keys)
        columns.append(span_sums(again, lines.first[:-1], lines.first[1:]) / count)
    again = np.append(False, (words.key[1:] == words.key[:-1]) & (words.text[1:] == words.text[:-1]))[: len(words.key)]
    columns.append(span_sums(again, lines.first[:-1], lines.first[1:]) / count)
    own = np.column_stack(columns) if len(count) else np.empty((0, len(columns)))
    before, after, edge = np.zeros_like(own), np.zeros_like(own), np.zeros((len(own), 2))
    same = (lines.text[1:] == lines.text[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    edge[0:1, 0] = edge[-1:, 1] = 1
    edge[1:, 0], edge[:-1, 1] = ~same[:, 0], ~same[:, 0]
    return np.hstack([own, before, after, edge])


class Chains:
    """Lines of many documents arranged so that one array step advances every document by a line."""

    def __init__(self, text: np.ndarray):
        first = np.flatnonzero(np.diff(text, prepend=-1))
        length = np.diff(np.append(first, len(text)))
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        self.steps = [first[:n] + k for k, n in enumerate(alive)]

    def messages(self, score: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of good against bad from the lines up to each line, and from those after it."""
        forward, backward = score.copy(), np.zeros_like(score)
        for last, now in zip(self.steps[:-1], self.steps[1:], strict=True):
            odds = forward[last[: len(now)]]
            forward[now] += np.logaddexp(odds + stay[1], 0) - np.logaddexp(odds, stay[0])
        for now, after in zip(self.steps[-2::-1], self.steps[:0:-1], strict=True):
            odds = score[after] + backward[after]
            backward[now[: len(after)]] = np.logaddexp(odds + stay[1], 0) - np.logaddexp(odds, stay[0])
        return forward, backward


@dataclass
class LineField:
    """A trained field: feature scaling, weights (the last is the bias), and what staying in a state is worth."""

    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray
    stay: np.ndarray

    def good(self, features: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Probability that each line is good."""
        score = (features - self.mean) / self.scale @ self.weight[:-1] + self.weight[-1]
        forward, backward = Chains(text).messages(score, self.stay)
        return 1 / (1 + np.exp(-np.clip(forward + backward, -30, 30)))


def train_field(features: np.ndarray, text: np.ndarray, label: np.ndarray, rounds: int = 400, decay: float = 1e-3) -> LineField:
    """Maximise the likelihood of the lines' labels, every document weighing the same.

    Without lines nothing is known, and the field gives every line a half.
    """
    if not len(features):
        width = features.shape[1]
        return LineField(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros(2))
    mean, scale = features.mean(0), features.std(0) + 1e-6
    x = np.hstack([(features - mean) / scale, np.ones((len(features), 1))])
    chains = Chains(text)
    documents, number, length = np.unique(text, return_inverse=True, return_counts=True)
    share = 1 / length[number] / len(documents)
    last = np.flatnonzero(text[1:] == text[:-1])
    weight = np.zeros(x.shape[1] + 2)
    step, square = np.zeros_like(weight), np.zeros_like(weight)
    for k in range(1, rounds + 1):
        score, stay = x @ weight[:-2], weight[-2:]
        forward, backward = chains.messages(score, stay)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -30, 30)))
        # odds of the four ways to pass from a line to the next
        up = score[last + 1] + backward[last + 1]
        ways = np.array([np.full(len(last), stay[0]), up, forward[last], forward[last] + stay[1] + up])
        ways = np.exp(ways - ways.max(0))
        ways /= ways.sum(0)
        slope = np.concatenate(
            [
                x.T @ (share * (label - good)),
                [np.sum(share[last] * ((label[last] == 0) - ways[0])), np.sum(share[last] * ((label[last] == 1) - ways[3]))],
            ]
        )
        slope -= decay * weight
        step, square = 0.9 * step + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weight += 0.05 * step / (1 - 0.9**k) / (np.sqrt(square / (1 - 0.99**k)) + 1e-9)
    return LineField(mean, scale, weight[:-2], weight[-2:])


def _features(text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words = split_words(part.column(text), RULE)
            lines = split_lines(words)
            features = line_features(words, lines)
            bounds = np.searchsorted(lines.text, np.arange(part.num_rows + 1))
            kept = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) <= TRAINING_LINES))
            rows = [features[bounds[k] : bounds[k + 1]].astype(np.float32).tobytes() for k in kept]
            yield pa.RecordBatch.from_arrays(
                [part.column("good").take(pa.array(kept)), pa.array(rows, pa.binary())], ["good", "features"]
            )

    return run


def text_scores(field: LineField, texts: pa.Array) -> np.ndarray:
    """The length-weighted mean of each text's lines' probability of being good; 0 without words."""
    words = split_words(texts, RULE)
    lines = split_lines(words)
    good = field.good(line_features(words, lines), lines.text)
    size = (lines.end - lines.start).astype(float)
    total = np.bincount(lines.text, size, len(texts))
    return np.clip(np.bincount(lines.text, size * good, len(texts)) / np.maximum(total, 1), 0, 1)


def _scores(field: LineField, key: str, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(text_scores(field, part.column(text)))], [key, "score"])

    return run


def _good(field: LineField, text: str, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield part.filter(pa.array(text_scores(field, part.column(text)) >= least))

    return run


def fit_line_field(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> LineField:
    """Train a field on documents labelled 1 (good) or 0.

    Each line takes its document's label.  At most TRAINING_DOCUMENTS documents
    are used; null labels and documents without words or with more than
    TRAINING_LINES lines are not.  With none left, every text scores a half.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("good"))
    chosen = materialize(chosen.orderBy(F.xxhash64(key), key).limit(TRAINING_DOCUMENTS), "labels")
    sample = docs.select(key, text).join(F.broadcast(chosen), key).select("good", text)
    sample = sample.mapInArrow(_features(text), "good int, features binary").toArrow()
    width = len(line_features(*(lambda w: (w, split_lines(w)))(split_words(pa.array(["a"]), RULE)))[0])
    rows = sorted(zip(sample.column("features").to_pylist(), sample.column("good").to_pylist(), strict=True))
    features = [np.frombuffer(x, np.float32).reshape(-1, width) for x, _ in rows]
    length = [len(x) for x in features]
    return train_field(
        np.concatenate(features).astype(float) if rows else np.empty((0, width)),
        np.repeat(np.arange(len(rows)), length),
        np.repeat([good for _, good in rows], length),
    )


def score_quality(docs: DataFrame, field: LineField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every row: the length-weighted mean of its lines' probability of being good.

    Null and empty texts, and those of white space alone, have no good line and score 0.
    """
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(_scores(field, key, text), f"`{key}` {kind}, score double")


def drop_low_quality(docs: DataFrame, field: LineField, least: float = 0.3, text: str = "text") -> DataFrame:
    """Rows whose text scores at least `least`, columns as they are; texts without words go."""
    return docs.mapInArrow(_good(field, text, least), docs.schema)
