"""Periodic runs: stretches of text that say the same few words over and over.

A suffix automaton holds every stretch of a text's words, and its suffix links
form a tree in which a path from a prefix's state to the root covers all
stretches that end there.  Word by word, that path is accessed as in a link-cut
tree: it takes the colour of the new end and breaks up the coloured paths that
it crosses.  What a crossed segment tells is where its stretches ended last.  If
the longest of them is no shorter than the distance between the two ends, then
they overlap or touch, and the words in between repeat: a square.  Extended as
far as the longest stretch reaches, it is a run, which grows as its end moves on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickstar.llm.words import WHITESPACE, WordRule, Words, grams, repeated, slices, split_words

RULE = WordRule(WHITESPACE, lower=False)


def suffix_automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of every state, and the state of every prefix; state 0 is the root."""
    steps: list[dict[int, int]] = [{}]
    link, length, prefixes, last = [-1], [0], [], 0
    for word in words:
        new = len(length)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            to = steps[at][word]
            if length[to] > length[at] + 1:  # only its shorter stretches end here too
                part = len(length)
                steps.append(steps[to].copy())
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = part
                while at >= 0 and steps[at].get(word) == to:
                    steps[at][word] = part
                    at = link[at]
                to = part
            link[new] = to
        prefixes.append(new)
        last = new
    return link, length, prefixes


class ColouredPaths:
    """A rooted tree cut into vertical paths of one colour each.

    Each path is a splay tree ordered by depth; its root holds the colour, and
    its parent is the node above the path.
    """

    def __init__(self, parent: list[int]):
        self.up = parent[:]
        self.above = [-1] * len(parent)
        self.below = [-1] * len(parent)
        self.colour = [-1] * len(parent)

    def _splay(self, node: int) -> None:
        """Make `node` the root of its path's splay tree."""
        up, above, below = self.up, self.above, self.below
        while (parent := up[node]) >= 0 and (above[parent] == node or below[parent] == node):
            grand = up[parent]
            inner = grand >= 0 and (above[grand] == parent or below[grand] == parent)
            if inner and (above[grand] == parent) == (above[parent] == node):
                self._rotate(parent)
            elif inner:
                self._rotate(node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        up, above, below = self.up, self.above, self.below
        parent = up[node]
        grand = up[parent]
        if above[parent] == node:
            moved = above[parent] = below[node]
            below[node] = parent
        else:
            moved = below[parent] = above[node]
            above[node] = parent
        if moved >= 0:
            up[moved] = parent
        if grand >= 0:
            if above[grand] == parent:
                above[grand] = node
            elif below[grand] == parent:
                below[grand] = node
        up[parent], up[node] = node, grand
        self.colour[node] = self.colour[parent]

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from `node` to the root; returns (old colour, lowest node) of each segment that had one."""
        crossed, lower = [], -1
        while node >= 0:
            self._splay(node)
            old, rest = self.colour[node], self.below[node]
            if old >= 0:
                crossed.append((old, node))
            if rest >= 0:
                self.colour[rest] = old
            self.below[node] = lower
            lower, node = node, self.up[node]
        self.colour[lower] = colour
        return crossed


def periodic_runs(words: Sequence[int], least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least `least` words that hold their period `times` times, `times` >= 2."""
    link, length, prefixes = suffix_automaton(words)
    paths, reach = ColouredPaths(link), {}
    for end, state in enumerate(prefixes):
        for before, longest in paths.access(state, end):
            period, size = end - before, length[longest]
            if size >= (times - 1) * period:
                reach[before - size + 1, period] = end
    return sorted((start, end - start + 1, period) for (start, period), end in reach.items() if end - start + 1 >= least)


def repetitive_stretches(words: Words, least: int, times: int) -> Iterator[tuple[int, int]]:
    """First and last word (exclusive) of the stretches that can hold a run; every run is whole in one of them.

    In a run, every few words that follow each other occur again one period
    later or earlier.
    """
    few = min(max(least, times * period) + 1 - 2 * period for period in range(1, least + 1))
    keys, at = grams(words, few)
    group = words.text[at]
    for _ in range(3):
        again = repeated(group, keys)
        keys, at = keys[again], at[again]
        group = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(words.text[at], prepend=-1) != 0))
    edges = np.flatnonzero(np.diff(group, prepend=0, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if at[b - 1] + few - at[a] >= least:
            yield int(at[a]), int(at[b - 1]) + few


def _collapsed(text: str, least: int, times: int):
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words = split_words(part.column(text), RULE)
            found, dropped = [], np.zeros(len(words.key) + 1, np.int64)
            for lo, hi in repetitive_stretches(words, least, times):
                number = np.unique(words.key[lo:hi], return_inverse=True)[1].tolist()
                found += [(lo + start, length, period) for start, length, period in periodic_runs(number, least, times)]
            runs = np.array(sorted(found), np.int64).reshape(-1, 3)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(dropped)[:-1] == 0

            # the kept words' bytes, and one blank behind each but a text's last
            start, end, owner = words.start[kept], words.end[kept], words.text[kept]
            follow = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
            edge = np.zeros(len(words.data) + 2, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, end + follow, -1)
            used = np.cumsum(edge)[: len(words.data)] > 0
            data = words.data.copy()
            data[end[follow]] = 32
            offset = np.append(0, np.cumsum(used))[words.offset].astype(np.int32)
            valid = part.column(text).is_valid()
            texts = pa.StringArray.from_buffers(part.num_rows, pa.py_buffer(offset), pa.py_buffer(data[used]))
            texts = pa.compute.if_else(valid, texts, pa.scalar(None, pa.string()))

            of_text = words.text[runs[:, 0]] if len(runs) else np.empty(0, np.int64)
            places = [runs[:, 0] - words.first[of_text], runs[:, 1], runs[:, 2]]
            bounds = pa.array(np.searchsorted(of_text, np.arange(part.num_rows + 1)).astype(np.int32))
            runs = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([*map(pa.array, places)], fields=list(kind)))
            rest = part.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rest.columns, texts, runs], [*rest.schema.names, text, "runs"])

    return run


def collapse_runs(docs: DataFrame, least: int = 6, times: int = 4, text: str = "text") -> DataFrame:
    """`docs` with every periodic run cut down to its first period, and what was found.

    All columns stay, `text` with the words that are left, joined by single
    blanks.  A last column `runs` follows, which replaces one of that name: the
    runs as an array of (start, length, period) in words of the old text, by
    start and period.  A run is a stretch of words that repeats with its smallest
    period at least `times` times, is at least `least` words long and cannot be
    extended.  Runs may overlap; a word goes if it lies behind the first period
    of any.  Words are split at ASCII white space and compare exactly.  A null
    text stays null, and it has no runs; nor have empty ones.
    """
    kept = [f for f in docs.schema if f.name.lower() != "runs" and f.name != text]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.select(*(f"`{f.name}`" for f in kept), text).mapInArrow(
        _collapsed(text, least, times), f"{schema}`{text}` string, runs array<struct<start:long,length:long,period:long>>"
    ).select(*(f"`{c}`" for c in docs.columns if c.lower() != "runs"), "runs")
