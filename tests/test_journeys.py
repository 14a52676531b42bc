"""Category credit: removing a category for real gives the same effects, and credits add up to the journeys' revenue."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest

from clickstar.operators.clean import clean_events
from clickstar.operators.journeys import category_credit, journey_steps, removal_effects
from clickstar.sources.tables import RAW_EVENT_SCHEMA, read_shop_events, table_path
from tests.conftest import data_dir


def sale_chance(steps: list[tuple], removed: str | None = None) -> float:
    """The chance of a sale, by following all walks until nearly none are left."""
    names = sorted({x[1] for x in steps if x[1]})
    out = {name: sum(x[3] for x in steps if x[0] == name) for name in [None, *names]}
    here, sold = {None: 1.0}, 0.0
    for _ in range(20_000):
        after: dict = {}
        for source, target, sale, count in steps:
            part = here.get(source, 0) * count / out[source]
            if target is None:
                sold += part * sale
            elif target != removed:
                after[target] = after.get(target, 0) + part
        here = after
        if sum(here.values()) < 1e-13:
            break
    return sold


def test_effects_equal_removing_each_category():
    chance = random.Random(2)
    for size in (1, 2, 5):
        names = [f"c{k}" for k in range(size)]
        steps = [(a, b, False, chance.randint(1, 9)) for a in [None, *names] for b in names]
        steps += [(a, None, sold, chance.randint(1, 9)) for a in names for sold in (True, False)]
        whole = sale_chance(steps)
        for name, effect in removal_effects(steps).items():
            assert effect == pytest.approx(1 - sale_chance(steps, name) / whole)
    assert removal_effects([]) == {}
    assert removal_effects([(None, "a", False, 3), ("a", None, False, 3)]) == {"a": 0.0}


def test_a_small_log_by_hand(spark):
    t = lambda minute: np.datetime64("2024-01-01T10:00") + np.timedelta64(minute, "m")
    row = lambda minute, kind, category, session, price=1: (t(minute).item(), kind, 1, 1, category, "b", price, 1, session)
    rows = [
        # bought after two categories; the last view comes too late to matter
        row(0, "view", "a", "s1"), row(1, "view", "b", "s1"), row(2, "purchase", "b", "s1", 30), row(3, "view", "c", "s1"),
        row(0, "view", "a", "s2"),  # left without buying
        row(5, "purchase", "a", "s3", 99), row(6, "view", "a", "s3"),  # no view before the purchase
    ]
    log = spark.createDataFrame([(*x[:6], Decimal(x[6]), *x[7:]) for x in rows], RAW_EVENT_SCHEMA)
    found = {x.category_code: (x.removal_effect, x.credit) for x in category_credit(log).collect()}
    assert found == {"a": pytest.approx((1, 15)), "b": pytest.approx((1, 15))}


def test_credits_add_up(spark):
    clean = clean_events(read_shop_events(spark, table_path(data_dir("sf0.001"), "shop_events")))
    rows = category_credit(clean).collect()
    steps, revenue = journey_steps(clean)
    assert sum(x.credit for x in rows) == pytest.approx(float(revenue.first()[0]))
    steps = [tuple(x) for x in steps.collect()]
    whole = sale_chance(steps)
    for x in rows[:5]:
        assert x.removal_effect == pytest.approx(1 - sale_chance(steps, x.category_code) / whole, abs=1e-9)
    assert category_credit(clean.limit(0)).count() == 0
