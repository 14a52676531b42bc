"""Every cart that was left comes out once, also when the stream stops and starts again."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from clickstar.sources.store import new_run_dir
from clickstar.sources.tables import RAW_EVENT_SCHEMA
from clickstar.streaming.reminders import REMINDER_SCHEMA, cart_reminders_stream
from clickstar.streaming.visits import click_stream

START, HOUR, DAY = dt.datetime(2024, 1, 1), dt.timedelta(hours=1), dt.timedelta(days=1)


def test_reminders_over_restarts(spark):
    chance = random.Random(5)
    # clicks made up for the test: forty days, with purchases up to two days after a cart
    carts = [(START + HOUR * chance.randint(0, 960), chance.randint(1, 9), chance.randint(1, 4)) for _ in range(250)]
    buys = [(time + HOUR * chance.randint(0, 48), user, product) for time, user, product in carts if chance.random() < 0.5]
    end = START + 41 * DAY
    clicks = [*((*x, "cart") for x in carts), *((*x, "cart") for x in carts[:20]), *((*x, "purchase") for x in buys), (end, 0, 0, "cart"), (end, 0, 0, "purchase")]
    clicks.sort(key=lambda x: x[0] + HOUR * chance.randint(0, 24 * 5))  # up to five days late
    run = new_run_dir(spark, "test-reminders")
    size = len(clicks) // 4 + 1
    for k in range(4):
        rows = [(time, kind, product, None, None, None, None, user, None) for time, user, product, kind in clicks[k * size : (k + 1) * size]]
        spark.createDataFrame(rows, RAW_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        cart_reminders_stream(click_stream(spark, f"{run}/landing"), f"{run}/reminders", f"{run}/checkpoint").awaitTermination()
    found = Counter((x.carted_at, x.user_id, x.product_id) for x in spark.read.schema(REMINDER_SCHEMA).parquet(f"{run}/reminders").collect())
    left = {x for x in carts if not any(x[1:] == b[1:] and x[0] <= b[0] <= x[0] + DAY for b in buys)}
    assert set(found.values()) == {1}
    assert {*found} <= left
    decided = end - 8 * DAY - HOUR
    assert {x for x in left if x[0] < decided} <= {*found}
    assert len(found) > 50
