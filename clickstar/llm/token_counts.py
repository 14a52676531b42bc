"""Token counts of a document's sections, by offset mapping.

Each document is encoded once and whole, so tokens are those that a model sees.
The tokens' spans are then joined with the sections' spans.  A token that
crosses a boundary belongs to the section that holds most of its bytes, and to
the earlier one if two hold as many.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from clickstar.llm.words import slices, span_sums, text_bytes

#: How the byte-level vocabularies expect a text to be split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space from this length on is encoded apart from the words around it; the tokens are the same.
LONG_BLANK = 100_000
#: The characters that `\s` stands for in PATTERN.
BLANK = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = PATTERN) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A rank file's encoding, and the number of bytes of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    length = np.zeros(max(ranks.values()) + 1, np.int64)
    length[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), length


def encode_text(path: str, text: str, long: int = LONG_BLANK) -> np.ndarray:
    """The tokens of a text of any kind and length.

    PATTERN looks back from the end of white space, which it cannot do for
    millions of characters.  All but the last of them are one piece in any case.
    """
    encoding, _ = load_encoding(path)
    blanks, at, parts = load_encoding(path, r"\s+")[0], 0, []
    for found in re.finditer(f"{BLANK}{{{long},}}", text):
        end = found.end() - (found.end() < len(text))  # the last one may belong to the word behind it
        parts.append(encoding.encode_to_numpy(text[at : found.start()], disallowed_special=()))
        parts.append(blanks.encode_to_numpy(text[found.start() : end], disallowed_special=()))
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def tokens_per_span(ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of tokens of each section.

    `ends` has the tokens' end offsets, `bounds` those of the sections; both
    cover the text from 0 without gaps.
    """
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    first = np.searchsorted(bounds, starts, "right")
    last = np.searchsorted(bounds, ends, "left")
    owner = first.copy()
    for k in np.flatnonzero(last > first):  # crosses a boundary
        inner = bounds[first[k] : last[k]]
        owner[k] += int(np.argmax(np.diff(np.concatenate([[starts[k]], inner, [ends[k]]]))))
    return np.bincount(owner, minlength=len(bounds))


def _counts(file: str, key: str, text: str):
    opens = (np.arange(256) & 0xC0) != 0x80

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(file)
        _, length = load_encoding(path)
        for part in slices(batches, text):
            data, offset = text_bytes(part.column(text))
            row, section, start, end, tokens = [], [], [], [], []
            for k, value in enumerate(part.column(text)):
                if not value.as_py():
                    continue
                own = data[offset[k] : offset[k + 1]]
                bounds = np.union1d(np.flatnonzero(own == 10) + 1, [len(own)])
                ends = np.cumsum(length[encode_text(path, value.as_py())])
                tokens.append(tokens_per_span(ends, bounds))
                chars = span_sums(opens[own], np.zeros_like(bounds), bounds)
                start.append(np.concatenate([[0], chars[:-1]]))
                end.append(chars)
                row.append(np.full(len(bounds), k))
                section.append(np.arange(len(bounds)))
            if row:
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in (section, start, end, tokens)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(np.concatenate(row))), *columns], [key, "section", "start", "end", "n_tokens"]
                )

    return run


def count_section_tokens(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every line of every text: (key, section, start, end, n_tokens).

    `ranks` is the path of a byte-level vocabulary in tiktoken's format; Spark
    ships the file to the executors.  Sections are lines, counted from 0, with
    their line feeds; start and end count characters.  A section's tokens add up
    to the document's.  Null and empty texts have no sections.
    """
    docs.sparkSession.sparkContext.addFile(ranks)
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        _counts(os.path.basename(ranks), key, text), f"`{key}` {kind}, section long, start long, end long, n_tokens long"
    )
