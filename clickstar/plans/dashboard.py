"""The dashboard refresh: every figure and table from one shared star.

The star is built once, and the sales rows of its clean log, which are those of
its fact with natural columns, are stored.  All sixteen dashboard jobs read
that table, or the clean log for rates that count views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickstar.operators import behavior, dashboard, products, revenue, trends
from clickstar.operators.clean import sales_frame
from clickstar.operators.star import Star
from clickstar.plans.warehouse import row_counts
from clickstar.sources.store import TableStore

DASHBOARD_TABLES = (
    "kpi_total_users",
    "kpi_total_revenue",
    "kpi_total_purchases",
    "kpi_total_returns",
    "kpi_conversion_rate",
    "kpi_return_rate",
    "kpi_avg_order_value",
    "kpi_top_month",
    "kpi_top_spenders",
    "kpi_most_returned_category",
    "kpi_cards",
    "monthly_revenue",
    "monthly_purchase_vs_return",
    "top_brands",
    "funnel",
    "purchase_heatmap",
)


def dashboard_tables(clean: DataFrame, sales: DataFrame, categories: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard job over one clean log and its sales frame."""
    counts = revenue.sales_counts(sales)
    return {
        "kpi_total_users": revenue.sales_users(sales),
        "kpi_total_revenue": revenue.total_revenue(sales),
        "kpi_total_purchases": counts.select("total_purchases"),
        "kpi_total_returns": counts.select("total_returns"),
        "kpi_conversion_rate": behavior.conversion_rate(clean, "conversion_rate_percentage"),
        "kpi_return_rate": behavior.return_rate(clean, "return_rate_percentage"),
        "kpi_avg_order_value": revenue.revenue_per_buyer(sales, 2, "avg_order_value"),
        "kpi_top_month": trends.top_month_by_revenue(sales),
        "kpi_top_spenders": revenue.top_spenders(sales, 5, "total_spent"),
        "kpi_most_returned_category": products.most_returned_categories(sales, categories, 1, "return_count"),
        "kpi_cards": dashboard.kpi_cards(clean, sales),
        "monthly_revenue": trends.monthly_revenue(sales),
        "monthly_purchase_vs_return": trends.monthly_purchase_vs_return(sales),
        "top_brands": products.top_brands(sales),
        "funnel": behavior.funnel(clean),
        "purchase_heatmap": trends.purchase_heatmap(sales),
    }


def refresh_dashboard(star: Star, store: TableStore) -> DataFrame:
    """Compute and store every dashboard table; returns (table_name, row_count)."""
    sales = store.write(sales_frame(star.clean_events), "dashboard_sales")
    tables = dashboard_tables(star.clean_events, sales, star.dim_category)
    for name in DASHBOARD_TABLES:
        store.write(tables[name], name)
    return row_counts(store, DASHBOARD_TABLES)
