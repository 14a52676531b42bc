"""Revenue and buyer questions over sales rows (see `clean.sales_frame`).

Each is one aggregate: Spark computes partial sums in every task and
shuffles one row per task (or per group), so a crawler account holding a
tenth of the log costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.exprs import exact_ratio, is_type, top_n
from clickstar.operators.clean import CLEAN_SALES_SQL


def purchases(sales: DataFrame) -> DataFrame:
    return sales.where(is_type("purchase"))


def returns(sales: DataFrame) -> DataFrame:
    return sales.where(is_type("return"))


def total_revenue(sales: DataFrame) -> DataFrame:
    """Gross revenue: the sum of all purchase prices; returns are not subtracted."""
    return purchases(sales).agg(F.sum("price").cast("decimal(20,2)").alias("total_revenue"))


def purchasing_users(sales: DataFrame) -> DataFrame:
    """Exact number of distinct buyers."""
    return purchases(sales).agg(F.count_distinct("user_id").alias("purchasing_users"))


def approx_distinct(column: str, lg_config_k: int = 14):
    """Estimated distinct count of `column` from an HLL sketch (Apache DataSketches).

    Each task keeps a sketch of at most 2^lg_config_k bytes, so memory stays
    fixed however many values there are, and sketches merge across tasks.
    Small counts stay in the sketch's exact list mode; large ones have a
    relative standard error of about 1.04 / sqrt(2^lg_config_k), 0.8% at 14.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("double")


def approx_purchasing_users(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct buyers, estimated; 0 without purchases."""
    est = F.coalesce(approx_distinct("user_id", lg_config_k), F.lit(0.0))
    return purchases(sales).agg(est.alias("purchasing_users_approx"))


def revenue_per_buyer(sales: DataFrame, scale: int = 6, name: str = "revenue_per_buyer") -> DataFrame:
    """Gross revenue over distinct buyers, exact, rounded half up."""
    return purchases(sales).agg(
        exact_ratio(F.sum("price"), F.count_distinct("user_id"), scale).alias(name)
    )


def spend_per_user(sales: DataFrame) -> DataFrame:
    """Per buyer: purchase rows and total spend."""
    return purchases(sales).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("price").cast("decimal(20,2)").alias("spend"),
    )


def top_spenders(sales: DataFrame, n: int = 3, name: str = "money_spent") -> DataFrame:
    """The n users with the highest purchase spend, ties by user_id."""
    spend = spend_per_user(sales).select("user_id", F.col("spend").alias(name))
    return top_n(spend, n, [F.col(name).desc(), F.col("user_id").asc()])


def top_users_by_aov(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n users with the highest mean price per purchase row, ties by user_id."""
    spend = spend_per_user(sales).select(
        "user_id", exact_ratio(F.col("spend"), F.col("purchase_count"), 6).alias("aov")
    )
    return top_n(spend, n, [F.col("aov").desc(), F.col("user_id").asc()])


def sales_users(sales: DataFrame) -> DataFrame:
    """Users with any purchase or return."""
    return sales.agg(F.count_distinct("user_id").alias("total_users"))


def sales_counts(sales: DataFrame) -> DataFrame:
    """Purchase rows and return rows, repeats included, 0 when none."""
    return sales.agg(
        F.count_if(is_type("purchase")).alias("total_purchases"),
        F.count_if(is_type("return")).alias("total_returns"),
    )


TOTAL_REVENUE_SQL = CLEAN_SALES_SQL + """
SELECT CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue FROM buys
"""

PURCHASING_USERS_SQL = CLEAN_SALES_SQL + """
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS purchasing_users FROM buys
"""

REVENUE_PER_BUYER_SQL = CLEAN_SALES_SQL + """
SELECT ((2 * sum(cents) * 10000 + count(DISTINCT user_id))
        // NULLIF(2 * count(DISTINCT user_id), 0)) / 1000000::DOUBLE AS revenue_per_buyer
FROM buys
"""

AVG_ORDER_VALUE_SQL = CLEAN_SALES_SQL + """
SELECT ((2 * sum(cents) + count(DISTINCT user_id))
        // NULLIF(2 * count(DISTINCT user_id), 0)) / 100::DOUBLE AS avg_order_value
FROM buys
"""

TOP_SPENDERS_SQL = CLEAN_SALES_SQL + """
SELECT user_id, CAST(sum(price) AS DECIMAL(20,2)) AS money_spent
FROM buys GROUP BY user_id ORDER BY money_spent DESC, user_id LIMIT 3
"""

KPI_TOP_SPENDERS_SQL = CLEAN_SALES_SQL + """
SELECT user_id, CAST(sum(price) AS DECIMAL(20,2)) AS total_spent
FROM buys GROUP BY user_id ORDER BY total_spent DESC, user_id LIMIT 5
"""

TOP_USERS_BY_AOV_SQL = CLEAN_SALES_SQL + """
SELECT user_id, aov FROM (
  SELECT user_id,
         ((2 * sum(cents) * 10000 + count(*)) // (2 * count(*))) / 1000000::DOUBLE AS aov
  FROM buys GROUP BY user_id
) ORDER BY aov DESC, user_id LIMIT 10
"""

KPI_TOTAL_USERS_SQL = CLEAN_SALES_SQL + """
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS total_users FROM sales
"""

KPI_TOTAL_PURCHASES_SQL = CLEAN_SALES_SQL + """
SELECT CAST(count(*) AS BIGINT) AS total_purchases FROM buys
"""

KPI_TOTAL_RETURNS_SQL = CLEAN_SALES_SQL + """
SELECT CAST(count(*) AS BIGINT) AS total_returns FROM rets
"""
