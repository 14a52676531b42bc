"""Late deliveries: batch loads, the incremental warehouse and the streaming load agree."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from clickstar.operators.clean import clean_events
from clickstar.operators.late import LATE_COLUMNS, late_additions, possible_copies, stored_on_dates
from clickstar.plans import jobs
from clickstar.plans.incremental import IncrementalWarehouse
from clickstar.sources.store import new_run_dir
from clickstar.sources.tables import LATE_EVENT_SCHEMA, RAW_EVENT_SCHEMA, read_late_events, read_shop_events, table_path
from clickstar.streaming.deliveries import (
    batch_totals_stream,
    delivery_stream,
    ingest_late_stream,
    ingested_rows,
    monthly_sales_stream,
    running_totals,
    streamed_log,
)
from tests.conftest import data_dir
from tests.edge_log import edge_rows
from tests.test_plans import plan


def _rows(df):
    return Counter(tuple(r[c] for c in LATE_COLUMNS) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    source = data_dir("sf0.001")
    shop = clean_events(read_shop_events(spark, table_path(source, "shop_events")))
    late = read_late_events(spark, table_path(source, "late_events"))
    return source, shop, late


@pytest.fixture(scope="module")
def expected(tables):
    _, shop, late = tables
    return _rows(late_additions(shop, late))


def test_additions_skip_redeliveries(tables, expected):
    _, shop, late = tables
    assert expected and sum(expected.values()) < late.count()
    shop_rows = Counter(tuple(r) for r in shop.collect())
    assert not any(row[1:] in shop_rows for row in expected)
    # Loading the same batches again on top of the result adds nothing.
    log = shop.unionByName(late_additions(shop, late).drop("batch_no"))
    assert late_additions(log, late).count() == 0


def _brute_additions(log_rows, late_rows):
    """The rule spelled out row by row: a valid late row is added unless an equal row is in the
    log or in an earlier batch; NULL equals NULL."""
    valid = [r for r in late_rows if r[2] in ("view", "cart", "purchase", "return") and r[3] is not None and r[8] is not None]
    first = {}
    for r in valid:
        first[r[1:]] = min(first.get(r[1:], r[0]), r[0])
    known = set(log_rows)
    return Counter(r for r in valid if r[0] == first[r[1:]] and r[1:] not in known)


def test_additions_match_the_rule_on_repeats_and_nulls(spark):
    t1, t2 = datetime(2020, 1, 1, 9, 0), datetime(2020, 1, 2, 10, 30)
    # Made-up events for the test.
    in_log = (t1, "view", 1, 10, None, None, Decimal("1.50"), 7, "s1")
    hot = (t2, "purchase", 2, None, "a.b", "x", None, 8, None)
    no_time = (None, "cart", 3, 11, "c", None, Decimal("2.00"), 9, "s2")
    log_rows = [in_log, in_log, (t2, "view", 5, 10, None, "y", Decimal("3.00"), 7, "s1")]
    late_rows = (
        [(1, *in_log), (2, *in_log)]  # already in the log
        + [(1, *hot)] * 40 + [(2, *hot)] * 5  # repeated in its first batch and delivered again
        + [(3, *no_time), (3, *no_time), (2, *no_time)]  # no time; first seen in batch 2
        + [(1, t1, "click", 1, 10, None, None, None, 7, "s1"), (1, t1, "view", None, 10, None, None, None, 7, "s1")]
        + [(4, t1, "return", 1, 10, None, None, Decimal("1.50"), 7, "s1")]
    )
    late = spark.createDataFrame([(b, None, *r) for b, *r in late_rows], LATE_EVENT_SCHEMA).repartition(3)
    log = spark.createDataFrame(log_rows, RAW_EVENT_SCHEMA)
    got = _rows(late_additions(log, late))
    assert got == _brute_additions(log_rows, late_rows)
    assert got[(1, *hot)] == 40 and got[(2, *no_time)] == 1 and (3, *no_time) not in got


def test_grouping_into_runs_does_not_matter(spark, tables, expected):
    _, shop, late = tables
    batches = sorted(r.batch_no for r in late.select("batch_no").distinct().collect())
    cut = batches[len(batches) // 2]
    first = late_additions(shop, late.where(F.col("batch_no") <= cut))
    log = shop.unionByName(first.drop("batch_no"))
    second = late_additions(log, late.where(F.col("batch_no") > cut))
    assert _rows(first) + _rows(second) == expected


def test_incremental_warehouse(spark, tables, expected):
    source, shop, late = tables
    wh = IncrementalWarehouse(spark, new_run_dir(spark, "test-incremental"))
    wh.initialize(shop)
    before = {name: {tuple(r) for r in wh.table(name).collect()} for name in ("dim_users", "dim_products", "dim_category", "dim_date")}
    fact_before = wh.table("fact_sales").count()

    batches = sorted(r.batch_no for r in late.select("batch_no").distinct().collect())
    cut = batches[len(batches) // 3]
    # A stopped run: its load folder was written but never committed.
    wh._write(late.limit(5).select(*LATE_COLUMNS), "late_rows", "1-stopped")
    added = _rows(wh.load_late(late, through_batch=cut)) + _rows(wh.load_late(late))
    # However the batches are grouped into runs, the record of them is the same.
    assert sorted(wh.table("batch_loads").collect()) == sorted(jobs.warehouse_batch_loads(spark, source).collect())
    assert added == expected
    assert wh.last_batch() == batches[-1]
    assert wh.load_late(late).count() == 0  # nothing new the second time

    for name, old in before.items():
        now = {tuple(r) for r in wh.table(name).collect()}
        assert old <= now, f"{name} changed an existing key"
        keys = [r[0] for r in wh.table(name).collect()]
        assert len(keys) == len(set(keys)) and sorted(keys) == list(range(1, len(keys) + 1))
    clean_rows = wh.table("clean_events").count()
    assert clean_rows == shop.count() + sum(expected.values())
    ids = sorted(r.sales_id for r in wh.table("fact_sales").collect())
    assert ids == list(range(1, len(ids) + 1)) and len(ids) >= fact_before


def test_loads_that_add_nothing_are_committed(spark, tables):
    """Some batches hold re-deliveries alone; the warehouse and the stream take them like any other."""
    _, shop, late = tables
    again = shop.where("event_time is not null").limit(20).select(F.lit(3).cast("long").alias("batch_no"), F.lit(None).cast("timestamp_ntz").alias("received_at"), "*")
    wh = IncrementalWarehouse(spark, new_run_dir(spark, "test-redelivered"))
    wh.initialize(shop)
    assert wh.table("late_rows").count() == 0
    assert wh.load_late(again).count() == 0
    assert wh.last_batch() == 3
    later = late.where(F.col("batch_no") > 3)
    added = _rows(wh.load_late(later))
    assert added == _rows(wh.table("late_rows")) == _rows(late_additions(shop, later))
    assert wh.table("clean_events").count() == shop.count() + sum(added.values())

    run = new_run_dir(spark, "test-redelivered-stream")
    again.write.parquet(f"{run}/landing")
    ingest_late_stream(delivery_stream(spark, f"{run}/landing"), shop, f"{run}/log", f"{run}/checkpoint").awaitTermination()
    assert ingested_rows(spark, f"{run}/log").count() == 0


def test_registered_load_resumes(spark, tables, expected):
    source, *_ = tables
    assert _rows(jobs.late_delivery_merge(spark, source)) == expected
    assert _rows(jobs.late_delivery_merge(spark, source)) == expected
    assert _rows(jobs.stream_event_ingest(spark, source)) == expected
    assert _rows(jobs.stream_event_ingest(spark, source)) == expected


def _deliveries(folder, source, bounds):
    """Write late rows into delivery files, one per range of batches (files made for the test)."""
    con = duckdb.connect()
    for lo, hi in bounds:
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{source}/late_events.parquet') "
            f"WHERE batch_no > {lo} AND batch_no <= {hi}) TO '{folder}/delivery_{lo + 1:06d}.parquet' (FORMAT parquet)"
        )


def test_stream_restart_neither_loses_nor_repeats(spark, tables, expected, tmp_path):
    source, shop, late = tables
    batches = sorted(r.batch_no for r in late.select("batch_no").distinct().collect())
    a, b = batches[len(batches) // 3], batches[2 * len(batches) // 3]
    landing = tmp_path / "landing"
    landing.mkdir()
    run = new_run_dir(spark, "test-stream")
    sink, checkpoint = f"{run}/log", f"{run}/checkpoint"

    _deliveries(landing, source, [(-1, a)])
    ingest_late_stream(delivery_stream(spark, str(landing)), shop, sink, checkpoint).awaitTermination()
    _deliveries(landing, source, [(a, b)])
    _deliveries(landing, source, [(b, 10**9)])
    # Restart: the checkpoint says the first file was consumed.
    ingest_late_stream(delivery_stream(spark, str(landing)), shop, sink, checkpoint).awaitTermination()
    ingest_late_stream(delivery_stream(spark, str(landing)), shop, sink, checkpoint).awaitTermination()

    assert _rows(ingested_rows(spark, sink)) == expected
    assert streamed_log(spark, sink).count() == shop.count() + sum(expected.values())


def test_copies_of_a_delivery_in_several_files(spark, tables, expected, tmp_path):
    """Every file takes half of the rows, copies of one row apart, so most batches arrive in two parts."""
    source, shop, _ = tables
    run = new_run_dir(spark, "test-split")
    duckdb.sql(f"CREATE TEMP TABLE late AS SELECT *, row_number() OVER (PARTITION BY {', '.join(LATE_COLUMNS)}) AS n FROM '{source}/late_events.parquet'")
    batches = [x[0] for x in duckdb.sql("SELECT DISTINCT batch_no FROM late ORDER BY 1").fetchall()]
    edges = [-1, *batches[:: max(1, len(batches) // 3)][1:], 10**9]
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        for part in (0, 1):
            folder = tmp_path / f"{lo}-{part}"
            folder.mkdir()
            duckdb.sql(f"COPY (SELECT * EXCLUDE n FROM late WHERE batch_no > {lo} AND batch_no <= {hi} AND n % 2 = {part}) TO '{folder}/part.parquet'")
            for file in folder.iterdir():
                (tmp_path / "landing").mkdir(exist_ok=True)
                (tmp_path / "landing" / f"{lo + 1:09d}-{part}.parquet").write_bytes(file.read_bytes())
            ingest_late_stream(delivery_stream(spark, str(tmp_path / "landing")), shop, f"{run}/log", f"{run}/checkpoint").awaitTermination()
    assert max(expected.values()) > 1
    assert _rows(ingested_rows(spark, f"{run}/log")) == expected


def test_a_delivery_reads_only_the_dates_it_touches(spark, tables):
    _, shop, late = tables
    stored = f"{new_run_dir(spark, 'test-dated')}/log"
    shop.withColumn("event_date", F.to_date("event_time")).write.partitionBy("event_date").parquet(stored)
    batch = late.where(F.col("batch_no") == late.agg(F.min("batch_no")).first()[0])
    log = stored_on_dates(spark.read.parquet(stored), batch)
    assert "dynamicpruning" in plan(log)
    dates = {r[0] for r in batch.select(F.to_date("event_time")).distinct().collect()} | {None}
    assert {r[0] for r in log.select(F.to_date("event_time")).distinct().collect()} <= dates
    assert _rows(late_additions(log, batch)) == _rows(late_additions(shop, batch))


def test_a_small_delivery_leaves_the_log_in_place(spark):
    """Even without Spark's own size guess, the delivery is broadcast and the log is not shuffled."""
    log = spark.createDataFrame(edge_rows(), RAW_EVENT_SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = possible_copies(log, log.limit(2))
        assert "BroadcastHashJoin" in plan(found) and "SortMergeJoin" not in plan(found)
        wanted = {tuple(x) for x in log.limit(2).collect()}
        assert {tuple(x) for x in found.collect()} == wanted
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_streaming_aggregates(spark, tables):
    source, _, late = tables
    run = new_run_dir(spark, "test-stream-aggregates")
    stream = delivery_stream(spark, source, "late_events.parquet")
    monthly_sales_stream(stream, f"{run}/monthly", f"{run}/c1").awaitTermination()
    batch_totals_stream(stream, f"{run}/batches", f"{run}/c2").awaitTermination()

    buys = late.where(
        (F.col("event_type") == "purchase")
        & F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_time").isNotNull()
        & F.col("price").isNotNull() & F.col("brand").isNotNull() & F.col("category_code").isNotNull()
        & F.col("user_session").isNotNull()
    )
    monthly = {(r.year, r.month): (r.n_o_p, r.tot_rev) for r in spark.read.parquet(f"{run}/monthly").collect()}
    assert sum(n for n, _ in monthly.values()) == buys.count()
    totals = running_totals(spark.read.parquet(f"{run}/batches")).collect()
    assert [r.batch_no for r in totals] == sorted(r.batch_no for r in late.select("batch_no").distinct().collect())
    assert all(x.purchases_to_date <= y.purchases_to_date and x.revenue_to_date <= y.revenue_to_date
               for x, y in zip(totals, totals[1:]))
    assert totals[-1].purchases_to_date == buys.count()
    assert totals[-1].revenue_to_date == sum(r for _, r in monthly.values())


@pytest.mark.parametrize("name", ["stream_monthly_sales", "stream_kpi_by_batch", "stream_event_ingest", "visits_from_clicks", "cart_reminders"])
def test_streams_read_tables_of_many_files(spark, tables, tmp_path, name):
    source, _, _ = tables
    for table in ("late_events", "shop_events"):
        spark.read.parquet(table_path(source, table)).repartition(3).write.parquet(table_path(str(tmp_path), table))
    job = getattr(jobs, name)
    found = Counter(map(tuple, job(spark, str(tmp_path)).collect()))
    assert found and found == Counter(map(tuple, job(spark, source).collect()))
