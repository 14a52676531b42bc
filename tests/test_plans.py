"""Plan checks: JVM-side expressions, pushed filters, pruned scans, no needless windows."""

from __future__ import annotations

import contextlib
import io

import pytest

from clickstar.operators import star
from clickstar.operators.journeys import ordered_funnel
from clickstar.plans import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

QUESTIONS = (
    "monthly_sales",
    "total_revenue",
    "top_spenders",
    "avg_days_between_purchases",
    "funnel",
    "purchased_then_returned",
    "high_value_low_return",
    "customer_stickiness",
    "kpi_cards",
    "approx_daily_active_users",
)


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUESTIONS)
def test_no_python_in_plan(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text


def test_cleaning_and_sales_filters_reach_the_scan(spark):
    text = plan(jobs.monthly_sales(spark, data_dir("sf0.001")))
    assert "In(event_type, [cart,purchase,return,view])" in text
    assert "IsNotNull(user_session)" in text and "IsNotNull(category_code)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("category_id" not in line for line in read)


def test_rates_read_two_columns(spark):
    text = plan(jobs.conversion_rate(spark, data_dir("sf0.001")))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<event_type:string,product_id:bigint,user_id:bigint>"]


def test_gap_mean_needs_no_window(spark):
    text = plan(jobs.avg_days_between_purchases(spark, data_dir("sf0.001")))
    assert "Window" not in text


def test_top_n_avoids_a_full_sort(spark):
    text = plan(jobs.top_spenders(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_the_log_is_not_shuffled_by_date_or_category(spark):
    clean = jobs.shop_clean(spark, data_dir("sf0.001"))
    sales = star.resolve_sales(clean, star.dim_products(clean), star.dim_category(clean), star.dim_date(clean))
    text = plan(sales)
    joins = text[text.index("(1)") :].split("\n\n")
    shuffled = [x for x in joins if "SortMergeJoin" in x and ("category_code" in x or "full_date" in x)]
    assert "BroadcastHashJoin" in text and not shuffled


def test_the_ordered_funnel_keeps_no_table_of_users(spark):
    rows = spark.createDataFrame([(1, 1, "view", None)], "product_id long, user_id long, event_type string, event_time timestamp_ntz")
    text = plan(ordered_funnel(rows))
    assert "Keys [1]: [product_id" in text and "Keys [2]" not in text
