"""Dashboard figures: one-row headline cards built from the shared operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.exprs import exact_ratio, is_type, percent, top_n
from clickstar.operators import products
from clickstar.operators.behavior import _half_up
from clickstar.operators.clean import CLEAN_SALES_SQL, is_sale


def kpi_cards(clean: DataFrame, sales: DataFrame) -> DataFrame:
    """One row: revenue, conversion, return rate, order value, top brand and top category.

    One pass over the log gives all counts and the revenue; the top brand and
    category come from top-1 rankings (ties by binary order), attached as scalar
    subqueries, and are NULL without purchases.
    """
    bought = is_sale(("purchase",))
    figures = clean.agg(
        F.sum(F.when(bought, F.col("price"))).cast("decimal(20,2)").alias("total_revenue"),
        F.count_distinct(F.when(bought, F.col("user_id"))).alias("buyers"),
        *[F.count_if(is_type(t)).alias(t) for t in ("view", "purchase", "return")],
    )
    top_category = top_n(
        sales.where(is_type("purchase")).groupBy("category_code").agg(F.sum("price").alias("rev")),
        1,
        [F.col("rev").desc(), F.col("category_code").asc()],
    ).select("category_code")
    return figures.select(
        "total_revenue",
        percent("purchase", "view").alias("conversion_rate"),
        percent("return", "purchase").alias("return_rate"),
        exact_ratio("total_revenue", "buyers", 2).alias("avg_order_value"),
        products.top_brands(sales, 1).select("brand").scalar().alias("top_brand"),
        top_category.scalar().alias("top_category"),
    )


KPI_CARDS_SQL = CLEAN_SALES_SQL + f"""
SELECT
  (SELECT CAST(sum(price) AS DECIMAL(20,2)) FROM buys) AS total_revenue,
  (SELECT {_half_up("100 * count(*) FILTER (WHERE event_type = 'purchase')",
                    "count(*) FILTER (WHERE event_type = 'view')", 2)} FROM clean) AS conversion_rate,
  (SELECT {_half_up("100 * count(*) FILTER (WHERE event_type = 'return')",
                    "count(*) FILTER (WHERE event_type = 'purchase')", 2)} FROM clean) AS return_rate,
  (SELECT {_half_up("sum(cents)", "100 * count(DISTINCT user_id)", 2)} FROM buys) AS avg_order_value,
  (SELECT brand FROM buys GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1) AS top_brand,
  (SELECT category_code FROM buys GROUP BY category_code
   ORDER BY sum(price) DESC, category_code LIMIT 1) AS top_category
"""
