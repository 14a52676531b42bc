"""Personal data in texts: patterns for its regular forms, a conditional random field for the others.

E-mail addresses, IP addresses, card numbers and phone numbers that are written
by the book are found by patterns and, for numbers, by counting and checking
digits.  People write them in other ways too: with "(at)", without a country
code, with a wrong digit.  A linear-chain conditional random field tags those.
It sees only the shapes of a word and its neighbours, is trained on a small table
of labelled sentences, and is decoded by Viterbi's algorithm for all sequences of
a batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickstar.llm.line_crf import Chains
from clickstar.llm.words import WHITESPACE, WordRule, Words, slices, span_sums, split_words, text_bytes

RULE = WordRule(WHITESPACE, lower=False)
KINDS = ["email", "ip", "card", "phone"]

#: Labelled sentences, one a line, with personal data as {kind:text}.  All of it is made up for training.
EXAMPLES = """
Write to {email:jane(at)example.org} for tickets.
write to {email:tom.miller(at)example.com}, please
Contact {email:office[at]example.net} or come by.
Anfragen an {email:info(at)beispiel.example} oder per Post
You can reach {email:ann @example.org} on weekdays.
My address is {email:mary.22@mail.example.com} since May.
und {email:die.55@post3.example.net} für alle
of {email:sales@example.org} in the list, and others
mail {email:root@localhost} if it fails
send it to {email:backup@server} at night
Schreiben Sie an {email:post[at]verein.example} bis Freitag
Host {ip:2001:db8::1} did not answer.
from {ip:2001:db8:0:12::a7} port 22
Connect to {ip:fe80::1ff:fe23:4567:890a} first
the address {ip:2001:db8:85a3::8a2e:370:7334} is blocked
deny {ip:fd00:12:34::9} and log it
the server {ip:192.0.2.17} is down
pour {ip:198.51.100.204} et les autres
that {ip:203.0.113.96} for thirty days
My card is {card:4000123412341235} until May.
charged to {card:5105 1051 0510 5101} today
Karte {card:4111-1111-1111-1112} gesperrt
the number {card:9807915762804490} was declined
paid with {card:1234 5678 9012 3456} and signed
on {card:3714496353984312} in March
le numéro {card:4532981276450983} ne passe pas
{card:7536784127813050} {card:4845168114407329} both expired
account {card:5500000000000005} {card:6011000000000012} and the rest
Call {phone:(030) 555-0142} after six.
call {phone:555-0199} or visit us
Tel. {phone:030/5550123} von neun bis zwölf
phone {phone:(415) 555-2671} for help
You may ring {phone:0171 5550188} at any time
Fax: {phone:(089) 5550 234} Herr Weber
Rufen Sie {phone:0049 30 5550177} an
text {phone:212-555-0134} to join
or dial {phone:1-800-555-0111} now
the desk {phone:646-555-0172} is open late
und dann {phone:305-555-0148} oder später
the {phone:+1 (017) 555-7713} of the office
und {phone:+1 (974) 555-0136} im Büro
appelez le {phone:01 55 50 12 34} avant midi
llame al {phone:915 550 123} por la tarde
el número {phone:(93) 555 01 22} no contesta
{phone:(017) 555-7713} {phone:(212) 555-0100} are both busy
On 2024-05-17 the shop was closed.
am 17.05.2024 um 12:30 Uhr
bis 2031-11-02 gültig und dann nicht mehr
la date 2019-08-23 est passée
from 1998 to 2004 he lived there
between 12-15 people came
It costs 1,299.00 dollars today.
for $49.99 or 45,00 EUR each
Licensed under the Apache License, Version 2.0.
Licensed under CC BY-NC 4.0.
version 3.11.2 of the program
see section 4.2.1 on page 117
order 48213 was shipped
Article no. 7731-204 is sold out
ISBN 978-3-16-148410-0 in paperback
the score was 3:2 after 90 minutes
about 1000000 people live here
some 1 000 000 000 stars
in 10115 Berlin near the river
It grew by 5% in 2023 and 7% in 2024.
chapter 12 has 34 pages and 5 tables
token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" in the file
the digest 9f86d081884c7d659a2feaa0c55ad015 matches
token = "7d3f2b9a05c1e84466ff0a1b2c3d4e5f60718293" and more
secret: "1188f96204dbebab91ab85687d33eeaaf9ac699e" is revoked
the key "0a9b8c7d6e5f4a3b2c1d0e9f8a7b6c5d4e3f2a1b" was found
commit 3f2a91c fixed it
id 123e4567-e89b-12d3-a456-426614174000 was deleted
follow @janedoe for news
thanks to @tom and @ann
we (all of us) agreed (in part) to go
a function f(x) of one variable
call print(x) and read(y) here
array[0] and list[12] are empty
room B204 on floor 2
at 52.5200 13.4050 on the map
ratio 16:9 at 1920x1080 pixels
flight LH2031 at 07:45
the 3rd of 12 and the 21st
speed of 300000 km/s in space
tax id 12/345/67890 on the form
1. First point 2. Second point 3. Third
temperatures of 20-25 degrees
a 10.5 inch screen, 256 GB
bible verse 3:16 and psalm 23
from 09:00 to 17:30 daily
Nr. 5 , 6 und 7 fehlen
"""

_LOCAL, _LABEL = b"[A-Za-z0-9._%+-]", b"[A-Za-z0-9-]"
_EMAIL = _LOCAL + b"++@" + _LABEL + rb"++(?:\." + _LABEL + b"++)++"
_PATTERNS = {
    "email": re.compile(b"(?<!" + _LOCAL + b")" + _EMAIL),
    "email here": re.compile(_EMAIL),
    "ip": re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(rb"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]"),
}
_NOT_DIGITS = bytes(sorted({*range(256)} - {*b"0123456789"}))


def _emails(data: bytes) -> Iterator[tuple[int, int]]:
    # an address begins where no sign of its kind stands before, or right behind another address
    at = 0
    while found := _PATTERNS["email here"].match(data, at) or _PATTERNS["email"].search(data, at):
        yield found.span()
        at = found.end()


def _checked(digits: bytes) -> bool:
    """Whether the last digit is right by Luhn's formula."""
    values = [x - 48 for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def regular_spans(data: bytes) -> list[tuple[int, int, int]]:
    """(kind, start, end) of personal data in its regular forms, in bytes; the kind is its place in KINDS.

    Each kind's matches are taken from the left and don't overlap.  An IP address
    has parts of at most 255, a card number 16 to 19 digits of which the last is
    right, and a phone number 8 to 15.
    """
    found = [(0, *span) for span in _emails(data)] if b"@" in data else []
    digits = lambda match: match[0].translate(None, _NOT_DIGITS)
    if b"." in data:
        found += [(1, *m.span()) for m in _PATTERNS["ip"].finditer(data) if all(len(p := x.lstrip(b"0")) < 4 and int(p or b"0") < 256 for x in m[0].split(b"."))]
    found += [(2, *m.span()) for m in _PATTERNS["card"].finditer(data) if m.end() - m.start() > 15 and 16 <= len(d := digits(m)) <= 19 and _checked(d)]
    if b"+" in data:
        found += [(3, *m.span()) for m in _PATTERNS["phone"].finditer(data) if 8 <= len(digits(m)) <= 15]
    return found


#: Character classes that make up a word's shape; each is counted up to the number given.
_SHAPE = {
    b"0123456789": 20,
    b"abcdefABCDEF": 2,
    b"ghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ": 2,
    b"@": 1,
    b"+": 1,
    b"(": 1,
    b")": 1,
    b"[": 1,
    b"]": 1,
    b".": 4,
    b":": 4,
    b"-": 4,
    b"/": 2,
    b",": 1,
    b'"\'=': 1,
    b"$%#*&": 1,
}
#: Up to which number of digits counts are alike.
_DIGITS = np.digitize(np.arange(21), [1, 2, 3, 4, 5, 6, 8, 10, 12, 14, 16, 17, 20])
#: Words of context on each side of a word.
CONTEXT = 2
#: Longer sequences of words with signs or digits are cut; data across a cut is joined again.
LONGEST = 256


def word_shapes(words: Words, at: np.ndarray) -> np.ndarray:
    """One-hot counts of the character classes of the words `at`, without closing punctuation, and of what the word starts with."""
    start, end = words.start[at], words.end[at]
    end = end - ((end - start > 1) & np.isin(words.data[end - 1], list(b".,;:!?")))
    columns = []
    for chars, most in _SHAPE.items():
        inside = np.zeros(256, np.int64)
        inside[list(chars)] = 1
        count = np.minimum(span_sums(inside[words.data], start, end), most)
        if most == 20:
            count, most = _DIGITS[count], _DIGITS[-1]
        columns.append(count[:, None] == np.arange(most + 1))
    first = words.data[start]
    columns.append(np.column_stack([first - 48 < 10, (first | 32) - 97 < 26, first >= 128]))
    return np.hstack(columns).astype(np.float32)


def telling_words(words: Words) -> np.ndarray:
    """Which words hold a digit, an @ or a pair of brackets, without which nothing is personal data."""
    mark = np.zeros(256, np.int64)
    mark[list(b"0123456789@")] = 2
    mark[list(b")]")] = 1
    opens = np.zeros(256, np.int64)
    opens[list(b"([")] = 1
    marks = span_sums(mark[words.data], words.start, words.end)
    return (marks > 1) | ((marks > 0) & (span_sums(opens[words.data], words.start, words.end) > 0))


def sequences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The telling words with CONTEXT others on each side, and the number of the sequence that each is in."""
    near = np.flatnonzero(telling_words(words))[:, None] + np.arange(-CONTEXT, CONTEXT + 1)
    inside = (near >= 0) & (near < len(words.key))
    near = np.where(inside, near, near[:, CONTEXT : CONTEXT + 1])
    at = np.unique(near[words.text[near] == words.text[near[:, CONTEXT]][:, None]])
    text = words.text[at]
    first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0))
    length = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, length)
    return at, np.cumsum(place % LONGEST == 0)


def sequence_features(words: Words, at: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Shapes of every word of the sequences and of its neighbours there, and a bias."""
    own = word_shapes(words, at)
    parts = [own, np.ones((len(own), 1), np.float32)]
    for step in range(1, CONTEXT + 1):
        same = (number[step:] == number[:-step])[:, None]
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[step:], after[:-step] = own[:-step] * same, own[step:] * same
        parts += [before, after]
    return np.hstack(parts)


def _logsum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


@dataclass
class TagField:
    """A trained field: what features and pairs of neighbouring tags are worth.

    Tag 0 is for other words; each kind has a tag for its first word (1, 3, ...)
    and one for the rest.
    """

    weight: np.ndarray
    change: np.ndarray

    def tags(self, features: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The likeliest tags of all sequences, by Viterbi's algorithm."""
        best, steps = features @ self.weight, Chains(number).steps
        came = np.zeros(best.shape, np.int64)
        for last, now in zip(steps[:-1], steps[1:], strict=True):
            ways = best[last[: len(now)], :, None] + self.change
            came[now] = ways.argmax(1)
            best[now] += ways.max(1)
        tag = best.argmax(1)  # right for each sequence's last word
        for now, after in zip(steps[-2::-1], steps[:0:-1], strict=True):
            tag[now[: len(after)]] = came[after, tag[after]]
        return tag


def train_tags(features: np.ndarray, number: np.ndarray, tag: np.ndarray, rounds: int = 300, decay: float = 0.02) -> TagField:
    """Maximise the likelihood of the sequences' tags."""
    tags, steps = 2 * len(KINDS) + 1, Chains(number).steps
    weight, change = np.zeros((features.shape[1], tags)), np.zeros((tags, tags))
    pairs = np.flatnonzero(number[1:] == number[:-1])
    truth, follow = np.eye(tags)[tag], np.zeros((tags, tags))
    np.add.at(follow, (tag[pairs], tag[pairs + 1]), 1)
    moved = [[np.zeros_like(x), np.zeros_like(x)] for x in (weight, change)]
    for k in range(1, rounds + 1):
        score = features @ weight
        forward, backward = score.copy(), np.zeros_like(score)
        for last, now in zip(steps[:-1], steps[1:], strict=True):
            forward[now] += _logsum(forward[last[: len(now)], :, None] + change, 1)
        for now, after in zip(steps[-2::-1], steps[:0:-1], strict=True):
            backward[now[: len(after)]] = _logsum((score + backward)[after][:, None, :] + change, 2)
        chance = forward + backward
        total = _logsum(chance, 1)
        both = forward[pairs][:, :, None] + change + (score + backward)[pairs + 1][:, None, :] - total[pairs][:, None, None]
        slopes = features.T @ (truth - np.exp(chance - total[:, None])), follow - np.exp(both).sum(0)
        for x, slope, (step, square) in zip((weight, change), slopes, moved, strict=True):
            slope -= decay * x
            step += 0.1 * (slope - step)
            square += 0.01 * (slope**2 - square)
            x += 0.1 * step / (1 - 0.9**k) / (np.sqrt(square / (1 - 0.99**k)) + 1e-9)
    return TagField(weight, change)


def fit_tags(examples: Iterable[str] = EXAMPLES.strip().splitlines()) -> TagField:
    """Train a field on sentences in which personal data stands as {kind:text}."""
    texts, spans = [], []
    for text in examples:
        plain, at = b"", 0
        for kind, start, end, a, b in [(m[1], *m.span(), *m.span(2)) for m in re.finditer(rb"\{(\w+):([^}]*)\}", text.encode())]:
            plain += text.encode()[at:start]
            spans.append((len(texts), KINDS.index(kind.decode()), len(plain), len(plain) + b - a))
            plain, at = plain + text.encode()[a:b], end
        texts.append((plain + text.encode()[at:]).decode())
    words = split_words(pa.array(texts, pa.string()), RULE)
    tag = np.zeros(len(words.key), np.int64)
    for text, kind, start, end in spans:
        inside = np.flatnonzero((words.end > words.offset[text] + start) & (words.start < words.offset[text] + end))
        tag[inside] = 2 * kind + 2
        tag[inside[0]] = 2 * kind + 1
    at, number = sequences(words)
    return train_tags(sequence_features(words, at, number), number, tag[at])


def _irregular_spans(words: Words, field: TagField, regular: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(text, kind, start, end) of what the field finds beside the regular data, of which `regular` marks the bytes."""
    at, number = sequences(words)
    if not len(at):
        return []
    tag = field.tags(sequence_features(words, at, number), number)
    covered = span_sums(regular, words.start[at], words.end[at]) > 0
    found, last = [], -1
    for k in np.flatnonzero((tag > 0) & ~covered):
        text, kind = int(words.text[at[k]]), int(tag[k] - 1) // 2
        if found and tag[k] % 2 == 0 and at[k] == last + 1 and found[-1][:2] == [text, kind]:
            found[-1][3] = int(words.end[at[k]])
        else:
            found.append([text, kind, int(words.start[at[k]]), int(words.end[at[k]])])
        last = at[k]
    spans = []
    for text, kind, start, end in found:
        inner = re.search(rb"[+(\[]?[A-Za-z0-9\x80-\xFF](?:.*[A-Za-z0-9\x80-\xFF])?", words.data[start:end].tobytes(), re.DOTALL)
        if inner:  # signs around the data are not part of it
            spans.append((text, kind, start + inner.start(), start + inner.end()))
    return spans


def _redacted(data: bytes, spans: list[tuple[int, int, int]]) -> bytes:
    """A text with a mark such as <email> in place of each span; spans that overlap get one mark, that of the first."""
    out, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            out += [data[at:start], f"<{KINDS[kind]}>".encode()]
        at = max(at, end)
    return b"".join([*out, data[at:]])


def personal_spans(texts: pa.Array, field: TagField) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, regular) of the personal data of each text, in bytes, by kind and start."""
    words = split_words(texts, RULE)
    spans, edges = [[] for _ in range(len(texts))], np.zeros(len(words.data) + 1, np.int64)
    for k, (a, b) in enumerate(zip(words.offset[:-1].tolist(), words.offset[1:].tolist(), strict=True)):
        for kind, start, end in regular_spans(words.data[a:b].tobytes()):
            spans[k].append((kind, start, end, True))
            edges[a + start] += 1
            edges[a + end] -= 1
    for k, kind, start, end in _irregular_spans(words, field, np.cumsum(edges)[:-1] > 0):
        spans[k].append((kind, start - int(words.offset[k]), end - int(words.offset[k]), False))
    return [*map(sorted, spans)]


def _redact(text: str, field: TagField):
    telling = np.isin(np.arange(256), list(b"0123456789@([")).astype(np.int64)
    opens = ((np.arange(256) & 0xC0) != 0x80).astype(np.int64)  # the first byte of a character

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            texts = part.column(text)
            data, offset = text_bytes(texts)
            some = np.flatnonzero(span_sums(telling[data], offset[:-1], offset[1:]))  # the others hold nothing
            found, changed = [[] for _ in range(part.num_rows)], {}
            for k, spans in zip(some.tolist(), personal_spans(texts.take(pa.array(some)), field), strict=True):
                if spans:
                    own = data[offset[k] : offset[k + 1]]
                    chars = np.append(0, np.cumsum(opens[own])).tolist() if len(own) else [0]
                    found[k] = [{"kind": KINDS[kind], "start": chars[a], "end": chars[b], "regular": base} for kind, a, b, base in spans]
                    changed[k] = _redacted(own.tobytes(), [x[:3] for x in spans]).decode()
            if changed:
                where = np.zeros(part.num_rows, bool)
                where[[*changed]] = True
                texts = pa.compute.replace_with_mask(texts, pa.array(where), pa.array([*changed.values()], texts.type))
            rest = part.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rest.columns, texts, pa.array(found, _FOUND)], [*rest.schema.names, text, "found"])

    return run


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("regular", pa.bool_())]))


def redact_personal_data(docs: DataFrame, field: TagField, text: str = "text") -> DataFrame:
    """`docs` with personal data in `text` replaced by marks such as <email>, and what was found.

    All columns stay.  A last column `found` follows, which replaces one of that
    name: an array of (kind, start, end, regular) in characters of the old text,
    in the order of KINDS and then by start.  `regular` tells what patterns find,
    as `regular_spans` says, from what the field adds; the two don't overlap.  A
    null text stays null and holds nothing, like an empty one.
    """
    kept = [f for f in docs.schema if f.name.lower() != "found" and f.name != text]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.select(*(f"`{f.name}`" for f in kept), text).mapInArrow(
        _redact(text, field), f"{schema}`{text}` string, found array<struct<kind:string,start:long,end:long,regular:boolean>>"
    ).select(*(f"`{c}`" for c in docs.columns if c.lower() != "found"), "found")
