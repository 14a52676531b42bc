"""Personal data: regular forms equal a plain search with the patterns, and the field finds forms that training never held."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest

from clickstar.llm.personal_data import KINDS, fit_tags, personal_spans, redact_personal_data, regular_spans
from clickstar.llm.queries import personal_data
from tests.conftest import data_dir
from tests.llm.plain import ODD_TEXTS, made_up_texts, sha256

SCHEMA = "doc_id long, text string"

# all personal data below is made up for the tests


@pytest.fixture(scope="module")
def field():
    return fit_tags()


def luhn(digits: str) -> bool:
    doubled = [int(x) * (1 + k % 2) for k, x in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def plainly(text: str | None) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (rule, right) in rules.items() for m in re.finditer(rule, text or "") if right(m)]


def shown(spans) -> str:
    return ",".join(":".join(map(str, x)) for x in spans)


def test_regular_forms_equal_a_plain_search():
    chance = random.Random(4)
    parts = ["a", "B", "@", "@", ".", ".", "-", "_", "+", "+", " ", "(", ")", "0", "1", "25", "255", "4111", "1111", "é", "x@y.z", "1.2.3.4", "\n"]
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 25)))
        assert [(KINDS[k], a, b) for k, a, b in regular_spans(text.encode("latin-1"))] == plainly(text), text


def test_documents_equal_a_plain_search(spark):
    source = data_dir("sf0.01")
    texts = dict(map(tuple, spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()))
    rows = personal_data(spark, source).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plainly(texts[row.doc_id])
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(x[0] == kind for x in spans) for kind in KINDS]
        assert row.base_sha256 == sha256(shown(spans))
        assert {*shown(spans).split(",")} <= {*row.spans.split(","), ""}
    assert sum(bool(x.spans) for x in rows) > 20


def invented(seed: int) -> list[tuple[str, str | None, str]]:
    """(sentence, kind, data) with random names and numbers, in forms that patterns miss; some hold none."""
    chance = random.Random(seed)
    n = lambda digits: "".join(chance.choices("123456789", k=digits))
    before, after = made_up_texts(seed, [4, 5], 500)
    wrong = next(x for x in iter(lambda: n(16), "") if not luhn(x))
    name = "".join(chance.choices("abcdefghijklmnop", k=6))
    forms = [
        ("email", f"{name}(at)example.com"),
        ("email", f"{name}[at]{name[:4]}.example"),
        ("card", wrong),
        ("phone", f"({n(3)}) {n(3)}-{n(4)}"),
        ("phone", f"{n(3)}-{n(3)}-{n(4)}"),
        ("ip", f"2001:db8:{n(2)}::{n(1)}f"),
        (None, f"{n(2)}%"),
        (None, f"version {n(1)}.{n(1)}"),
        (None, f"20{n(2)}-05-1{n(1)}"),
        (None, f"{n(3)} pages"),
        (None, f"(see {name})"),
    ]
    return [(f"{before} {data} {after}", kind, data) for kind, data in forms]


def test_other_forms_of_held_out_sentences(field):
    sentences = [x for seed in range(100) for x in invented(seed)]
    found = personal_spans(pa.array([x[0] for x in sentences]), field)
    right = wrong = 0
    for (text, kind, data), spans in zip(sentences, found, strict=True):
        got = [(KINDS[k], text.encode()[a:b].decode()) for k, a, b, _ in spans]
        right += kind is not None and got == [(kind, data)]
        wrong += kind is None and bool(got)
    assert right >= 0.9 * sum(x[1] is not None for x in sentences)
    assert wrong <= 0.03 * sum(x[1] is None for x in sentences)


def test_redacted_texts_keep_everything_else(spark, field):
    texts = [*ODD_TEXTS, "é mail a.b@example.org, or +1 (212) 555-0100!", "two: 192.0.2.1 (030) 555-0142"]
    docs = spark.createDataFrame([(k or None, x, k, "v") for k, x in enumerate(texts)], f"{SCHEMA}, start int, found string")
    redacted = redact_personal_data(docs, field)
    assert redacted.columns == ["doc_id", "text", "start", "found"]
    rows = {x.start: x for x in redacted.collect()}
    for k, text in enumerate(ODD_TEXTS):
        assert rows[k].text == text and not rows[k].found
    assert [rows[k].text for k in (len(ODD_TEXTS), len(ODD_TEXTS) + 1)] == ["é mail <email>, or <phone>!", "two: <ip> <phone>"]
    assert [tuple(x) for x in rows[len(ODD_TEXTS)].found] == [("email", 7, 22, True), ("phone", 27, 44, True)]
    assert redact_personal_data(docs.limit(0), field).count() == 0


def test_long_runs_of_one_sign_take_linear_time(field):
    begin = time.monotonic()
    for sign in ("1", "a", "a.", "1.", "+1", "1 ", "@", "a@", "(", "(1) "):
        personal_spans(pa.array([sign * 500_000]), field)
    assert time.monotonic() - begin < 100
