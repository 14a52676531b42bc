"""Purchases summarised at every level of their dimensions, for pivot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.exprs import is_type
from clickstar.operators.clean import CLEAN_SALES_SQL


def sales_cube(sales: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and revenue by month, brand and category code, with every subtotal and the total.

    A NULL dimension means all its values; sales rows have none of their own.
    Rows are first folded to one per month, brand, category and buyer, so the
    eight levels multiply those and not the log.
    """
    month = F.struct(F.year("event_date").alias("year"), F.month("event_date").alias("month")).alias("period")
    buys = sales.where(is_type("purchase")).groupBy(month, "brand", "category_code", "user_id")
    folded = buys.agg(F.count(F.lit(1)).alias("rows"), F.sum("price").alias("price"))
    levels = folded.cube("period", "brand", "category_code").agg(
        F.sum("rows").alias("purchases"), F.count_distinct("user_id").alias("buyers"), F.sum("price").cast("decimal(20,2)").alias("revenue")
    )
    return levels.where("purchases > 0").select("period.year", "period.month", "brand", "category_code", "purchases", "buyers", "revenue")


SALES_CUBE_SQL = CLEAN_SALES_SQL + """
SELECT CAST(m[1] AS INT) AS year, CAST(m[2] AS INT) AS month, brand, category_code, count(*)::BIGINT AS purchases,
       count(DISTINCT user_id)::BIGINT AS buyers, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM (SELECT *, [year(event_date), month(event_date)] AS m FROM buys)
GROUP BY CUBE (m, brand, category_code) HAVING count(*) > 0
"""
