"""Stored tables: round trips, re-runs and overwrites."""

from __future__ import annotations

import dataclasses
from collections import Counter

import pytest

from clickstar.operators.clean import clean_events
from clickstar.operators.collation import dimensions_case_insensitive
from clickstar.operators import revenue, trends
from clickstar.operators.clean import sales_frame
from clickstar.operators.star import Star
from clickstar.plans import jobs, warehouse
from clickstar.plans.dashboard import DASHBOARD_TABLES
from clickstar.plans.jobs import shop_clean
from clickstar.sources.store import TableStore, new_run_dir, published
from tests.conftest import data_dir
from tests.edge_log import edge_log
from tests.test_plans import plan


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_roundtrip_keeps_every_table(spark):
    clean = clean_events(edge_log(spark))
    from clickstar.operators.star import build_star

    built = build_star(clean)
    report = warehouse.star_roundtrip(built, TableStore(spark, new_run_dir(spark, "test-roundtrip")))
    rows = {r.table_name: r for r in report.collect()}
    assert set(rows) == set(Star.TABLES)
    assert all(r.same and r.rows_written == r.rows_read for r in rows.values())


def test_same_rows_detects_a_difference(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k int, v string")
    r = warehouse.same_rows(a, b).first()
    assert (r.rows_written, r.rows_read, r.same) == (3, 3, False)
    assert warehouse.same_rows(a, a).first().same


def test_same_rows_shuffles_no_row(spark):
    a = spark.createDataFrame([(1, None), (None, 2)], "k int, v int")
    b = spark.createDataFrame([(None, 1), (2, None)], "k int, v int")
    assert not warehouse.same_rows(a, b).first().same
    assert warehouse.same_rows(a.limit(0), b.limit(0)).first().same
    assert "hashpartitioning" not in plan(warehouse.same_rows(a, b))


def test_rebuild_gives_same_tables_and_overwrites(spark):
    clean = shop_clean(spark, data_dir("sf0.001"))
    store = TableStore(spark, new_run_dir(spark, "test-rebuild"))
    first = {name: _multiset(df) for name, df in warehouse.build_warehouse(clean, store).tables().items()}
    second = {name: _multiset(df) for name, df in warehouse.build_warehouse(clean, store).tables().items()}
    assert first == second
    counts = {r.table_name: r.row_count for r in warehouse.row_counts(store, Star.TABLES).collect()}
    assert counts == {name: sum(rows.values()) for name, rows in first.items()}
    stored = warehouse.read_warehouse(store)
    fact_keys = {r.product_key for r in stored.fact_sales.collect()}
    assert fact_keys <= {r.product_key for r in stored.dim_products.collect()}


def test_approximate_counts_within_five_percent(spark):
    clean = shop_clean(spark, data_dir("sf0.01"))
    sales = sales_frame(clean)
    exact = revenue.purchasing_users(sales).first().purchasing_users
    approx = revenue.approx_purchasing_users(sales).first().purchasing_users_approx
    assert abs(approx - exact) <= 0.05 * exact
    from pyspark.sql import functions as F

    exact_daily = {
        r.d: r.n
        for r in clean.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("d"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    approx_daily = {r.event_date: r.active_users_approx for r in trends.approx_daily_active_users(clean).collect()}
    assert set(approx_daily) == set(exact_daily)
    assert all(abs(approx_daily[d] - n) <= 0.05 * n for d, n in exact_daily.items())


def test_case_insensitive_dimensions(spark):
    import unicodedata

    # Made-up brand spellings: one brand in four forms, one distinct brand, a blank and a NULL.
    forms = ["Café", unicodedata.normalize("NFD", "café"), "CAFÉ", "cafe", "Bolt", " cafe", None]
    rows = [(None, "view", 1, None, "a.b" if i % 2 else "A.B", b, None, 1, None) for i, b in enumerate(forms)]
    from clickstar.sources.tables import RAW_EVENT_SCHEMA

    clean = spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
    dims = dimensions_case_insensitive(clean).collect()
    brands = sorted((r.key, r.value, r.variants) for r in dims if r.dimension == "brand")
    assert brands == [(1, None, 0), (2, " cafe", 1), (3, "Bolt", 1), (4, "CAFÉ", 4)]
    codes = [(r.key, r.value, r.variants) for r in dims if r.dimension == "category"]
    assert codes == [(1, "A.B", 2)]


def test_same_rows_with_another_column_name(spark):
    a = spark.createDataFrame([(1,), (2,)], "k int")
    r = warehouse.same_rows(a, a.toDF("other")).first()
    assert (r.rows_written, r.rows_read, r.same) == (2, 2, False)


def test_a_later_build_takes_the_place_of_the_first(spark):
    for sf in ("sf0.001", "odd"):
        counts = {r.table_name: r.row_count for r in jobs.warehouse_build(spark, data_dir(sf)).collect()}
        assert published(spark, "warehouse").read("fact_sales").count() == counts["fact_sales"]


def test_dashboard_tables_equal_the_questions(spark):
    source = data_dir("sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.dashboard_build(spark, source).collect()}
    assert set(counts) == set(DASHBOARD_TABLES)
    stored = published(spark, "dashboard")
    for name in DASHBOARD_TABLES:
        assert _multiset(stored.read(name)) == _multiset(getattr(jobs, name)(spark, source)), name


def test_csv_warehouse_holds_the_parsed_events(spark):
    source = data_dir("sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.csv_warehouse_build(spark, source).collect()}
    events = jobs.csv_ingest(spark, source)
    assert counts["raw_events"] == events.count() and counts["rejected_lines"] > 0
    assert counts["clean_events"] == clean_events(events).count()


def test_audits_follow_a_changed_log(spark, tmp_path):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/shop_events.parquet")
    for k, rows in enumerate((log, log.where("user_id % 2 = 0"))):
        (tmp_path / "shop_events.parquet").mkdir(exist_ok=True)
        rows.write.mode("append" if k == 0 else "overwrite").parquet(str(tmp_path / "shop_events.parquet"))
        spark.catalog.refreshByPath(str(tmp_path / "shop_events.parquet"))
        total = jobs.dq_null_counts(spark, str(tmp_path)).first().total_rows
        assert total == jobs.shop_sales(spark, str(tmp_path)).count()


def test_a_missing_column_is_named(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/shop_events.parquet").withColumnRenamed("user_id", "uid").write.parquet(str(tmp_path / "shop_events.parquet"))
    with pytest.raises(ValueError, match="user_id"):
        jobs.clean_events(spark, str(tmp_path))


def test_audit_report_and_flag_are_stored(spark):
    built = jobs.built_star(spark, data_dir("sf0.001"))
    store = TableStore(spark, new_run_dir(spark, "test-audit"))
    warehouse.run_audit(built, store, strict=True)
    assert store.read("audit_status").first().passed
    damaged = dataclasses.replace(built, dim_users=built.dim_users.limit(3))
    with pytest.raises(warehouse.AuditFailed):
        warehouse.run_audit(damaged, store, strict=True)
    assert not store.read("audit_status").first().passed
    assert store.read("audit_report").where("violations > 0").count() == 2
