"""The corpus operators' rules in plain Python, for small tables: slow, and with nothing to save work."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    """A-Z as a-z, and nothing else."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = SPACED.findall(lower(text))
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def similar(docs: list[tuple], n: int, percent: int) -> list[tuple]:
    """(doc_id, n_shingles, component_id, n_links) of each (doc_id, text)."""
    sets = [shingles(text, n) for _, text in docs]
    near = [[] for _ in docs]
    for a, b in combinations([k for k, x in enumerate(sets) if x], 2):
        if min(len(sets[a]), len(sets[b])) * 100 < percent * max(len(sets[a]), len(sets[b])):
            continue
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            near[a].append(b)
            near[b].append(a)
    found: dict[int, int] = {}
    for k in sorted(range(len(docs)), key=lambda k: docs[k][0]):
        todo = [k]
        while todo:
            if (at := todo.pop()) not in found:
                found[at] = docs[k][0]
                todo += near[at]
    return [(doc_id, len(sets[k]), found[k], len(near[k])) for k, (doc_id, _) in enumerate(docs)]


def overlap(docs: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    """(doc_id, n_words, n_hit, items) of each (doc_id, text)."""
    passages: dict[tuple, set] = {}
    for item, text in items:
        words = LETTERS.findall(lower(text))
        size = min(window, len(words))
        for k in range(len(words) - size + 1) if size else ():
            passages.setdefault(tuple(words[k : k + size]), set()).add(item)
    out = []
    for doc_id, text in docs:
        words = LETTERS.findall(lower(text))
        hit, found = set(), set()
        for size in {len(x) for x in passages}:
            for k in range(len(words) - size + 1):
                if of := passages.get(tuple(words[k : k + size])):
                    hit |= {*range(k, k + size)}
                    found |= of
        out.append((doc_id, len(words), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    words = SPACED.findall(text or "")
    lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    count = Counter(windows)
    again = {k + i for k, x in enumerate(windows) if count[x] > 1 for i in range(5)}
    return len(words), sum(map(len, words)), sum((text or "").count(x) for x in "#*$%&|<>"), len(lines) - len({*lines}), len(again)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts(seed: int, sizes: list[int], vocabulary: int = 300) -> list[str]:
    """Invented texts of so many words; common words are much more frequent than rare ones."""
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdefghijklmnoprstuvwäéß", k=chance.randint(2, 9))) for _ in range(vocabulary)]
    weights = [1 / (k + 3) for k in range(vocabulary)]
    return [" ".join(chance.choices(words, weights, k=n)) for n in sizes]


def edited(text: str, changes: int, seed: int) -> str:
    """A text with so many words replaced, taken out or put in."""
    chance, words = random.Random(seed), text.split(" ")
    for k in range(changes):
        at = chance.randrange(len(words))
        words[at : at + 1] = [[f"new{seed}x{k}"], [], [words[at], f"more{seed}x{k}"]][chance.randrange(3)]
    return " ".join(words)


#: Texts that are made up to be awkward.
ODD_TEXTS = [None, "", " \n\t ", "a", "A", "\n\n\n", "one two", "One  TWO", "x" * 5000, "é" * 40, "  ", "😀 😀 😀 😀 😀 😀", "\x00 \x01 \r\n b"]
