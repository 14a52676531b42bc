"""Streamed visits equal a plain split of the whole log, in whatever order the clicks arrive."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from clickstar.sources.store import new_run_dir
from clickstar.sources.tables import RAW_EVENT_SCHEMA
from clickstar.streaming.visits import click_stream, visits, visits_stream

START = dt.datetime(2024, 1, 1, 20)


def plain_visits(clicks: list[tuple]) -> Counter:
    users, found = defaultdict(list), Counter()
    for time, kind, user in clicks:
        users[user].append((time, kind))
    for user, own in users.items():
        visit = []
        for time, kind in [*sorted(own), (dt.datetime.max, "")]:
            if visit and time > visit[-1][0] + dt.timedelta(minutes=30):
                kinds = Counter(x for _, x in visit)
                found[user, visit[0][0], visit[-1][0], len(visit), kinds["view"], kinds["cart"], kinds["purchase"]] += 1
                visit = []
            visit.append((time, kind))
    return found


def test_any_order_of_arrival_and_restarts(spark):
    chance = random.Random(1)
    # clicks made up for the test: visits across midnight, pauses of exactly 30 minutes, and repeated rows
    clicks = [
        (START + dt.timedelta(minutes=10 * chance.randint(0, 600)), chance.choice(["view", "view", "cart", "purchase", "return"]), chance.randint(1, 6))
        for _ in range(600)
    ]
    expected = plain_visits(clicks)
    junk = [(START, "VIEW", 1), (START, "view", None), (None, "view", 1)]
    chance.shuffle(clicks)
    run = new_run_dir(spark, "test-visits")
    stored, checkpoint = f"{run}/visits", f"{run}/checkpoint"
    assert visits(spark, stored).count() == 0
    for k in range(4):
        rows = [(time, kind, 1, None, None, None, None, user, None) for time, kind, user in clicks[k::4] + junk]
        spark.createDataFrame(rows, RAW_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        if k != 1:  # the second and third file come in one run
            visits_stream(click_stream(spark, f"{run}/landing"), stored, checkpoint).awaitTermination()
    visits_stream(click_stream(spark, f"{run}/landing"), stored, checkpoint).awaitTermination()  # nothing new
    assert Counter(map(tuple, visits(spark, stored).collect())) == expected
