"""Published tables can be queried by name, and daily summaries answer other periods."""

from __future__ import annotations

from clickstar.operators.visitors import estimate, visitors_between
from clickstar.plans import jobs
from clickstar.plans.catalog import open_warehouse
from clickstar.sources.store import published
from tests.compare import duckdb_rows
from tests.conftest import data_dir


def test_a_later_session_joins_the_warehouse_by_name(spark):
    source = data_dir("sf0.001")
    profile = {(x.table_name, x.column_name): x for x in jobs.warehouse_catalog(spark, source).collect()}
    session = spark.newSession()
    for name in open_warehouse(session):
        table = session.table(name)
        columns = sorted((x for x in profile.values() if x.table_name == name), key=lambda x: x.position)
        assert [x.column_name for x in columns] == table.columns
        assert {x.row_count for x in columns} == {table.count()}
    column = profile["clean_events", "brand"]
    counts = session.sql("SELECT count_if(brand IS NULL), count(DISTINCT brand) FROM clean_events").first()
    assert (column.null_count, column.distinct_values) == tuple(counts)
    monthly = session.sql(
        "SELECT d.year, d.month, sum(f.price) FROM fact_sales f JOIN dim_date d USING (date_id) WHERE f.event_type = 'purchase' GROUP BY ALL"
    )
    assert {tuple(x) for x in monthly.collect()} == {(x.year, x.month, x.tot_rev) for x in jobs.monthly_sales(spark, source).collect()}


def test_any_period_from_the_stored_summaries(spark):
    source = data_dir("sf0.01")
    jobs.visitors_any_period(spark, source)
    daily = published(spark, "visitors").read("daily_visitors")
    for first, last in (("2023-12-24", "2024-01-06"), ("2023-01-01", "2025-01-01"), ("2020-01-01", "2020-02-01")):
        _, rows = duckdb_rows(
            source,
            f"""SELECT count(DISTINCT user_id) FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase', 'return')
            AND product_id IS NOT NULL AND CAST(event_time AS DATE) BETWEEN '{first}' AND '{last}'""",
        )
        found = visitors_between(daily, first, last).select(estimate("visitors")).first()[0]
        assert abs(found - rows[0][0]) <= 0.05 * rows[0][0]
