"""Product, brand and category rankings over sales rows.

Rankings aggregate first and rank the aggregated rows with a top-n (each task
keeps only its n best); surrogate keys are looked up afterwards for the n
winners only, by broadcasting those n rows into the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.exprs import is_type, top_n
from clickstar.operators.clean import CLEAN_SALES_SQL
from clickstar.operators.star import PRODUCT_COLUMNS

def _by_product_key() -> list:
    return [F.col(c).asc_nulls_first() for c in PRODUCT_COLUMNS]


def category_keys(winners: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach category_id to at most n winning category codes (NULL matches NULL)."""
    w = winners.alias("w")
    c = categories.select("category_id", "category_code").alias("c")
    joined = c.join(F.broadcast(w), F.col("c.category_code").eqNullSafe(F.col("w.category_code")))
    return joined.select("c.category_id", *[F.col(f"w.{x}") for x in winners.columns])


def top_category_by_revenue(sales: DataFrame, categories: DataFrame, n: int = 1) -> DataFrame:
    """The n categories with the highest purchase revenue, ties by category_id.

    category_id follows the binary order of codes, so ties break on the code
    before the key lookup.
    """
    revenue = (
        sales.where(is_type("purchase"))
        .groupBy("category_code")
        .agg(F.sum("price").cast("decimal(20,2)").alias("tot_rev"))
    )
    winners = top_n(revenue, n, [F.col("tot_rev").desc(), F.col("category_code").asc_nulls_first()])
    keyed = category_keys(winners, categories)
    return keyed.select("tot_rev", "category_id", "category_code").orderBy(
        F.col("tot_rev").desc(), "category_id"
    )


def most_returned_categories(
    sales: DataFrame, categories: DataFrame, n: int = 3, count_name: str = "fre"
) -> DataFrame:
    """The n categories with the most return rows, ties by category_id."""
    counts = sales.where(is_type("return")).groupBy("category_code").agg(F.count(F.lit(1)).alias(count_name))
    winners = top_n(counts, n, [F.col(count_name).desc(), F.col("category_code").asc_nulls_first()])
    keyed = category_keys(winners, categories)
    return keyed.select("category_id", "category_code", count_name).orderBy(
        F.col(count_name).desc(), "category_id"
    )


def top_brands(sales: DataFrame, n: int = 5) -> DataFrame:
    """The n brands with the most purchase rows, ties by brand in binary order."""
    counts = sales.where(is_type("purchase")).groupBy("brand").agg(F.count(F.lit(1)).alias("nop"))
    return top_n(counts, n, [F.col("nop").desc(), F.col("brand").asc_nulls_first()])


def _per_product(sales: DataFrame, min_purchases: int) -> DataFrame:
    return (
        sales.where(is_type("purchase"))
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("nop"),
            F.avg("price").cast("double").alias("avg_sp"),
        )
        .where(F.col("nop") >= min_purchases)
    )


def top_products_by_avg_price(
    sales: DataFrame, products: DataFrame, min_purchases: int = 5, n: int = 5
) -> DataFrame:
    """Products (product, brand, price triples) with the highest mean purchase price.

    Only products with at least `min_purchases` purchase rows qualify; ties
    break by product_key, the natural order of the triple.  `products` holds each
    triple once: a winner's key is the number of triples up to its own, so no
    other product needs to be numbered.
    """
    winners = top_n(_per_product(sales, min_purchases), n, [F.col("avg_sp").desc(), *_by_product_key()])
    triple = lambda row: F.struct(*[row[c] for c in PRODUCT_COLUMNS])  # NULLs compare as smallest
    best = winners.agg(F.collect_list(F.struct(*winners.columns))).scalar()
    upto = products.select(F.struct(*PRODUCT_COLUMNS).alias("product"), best.alias("best")).select(
        F.explode(F.filter("best", lambda w: F.col("product") <= triple(w))).alias("winner")
    )
    keyed = upto.groupBy("winner").agg(F.count(F.lit(1)).alias("product_key"))
    return keyed.select("product_key", "winner.brand", "winner.nop", "winner.avg_sp").orderBy(
        F.col("avg_sp").desc(), "product_key"
    )


def top_products_by_unit_revenue(sales: DataFrame, min_purchases: int = 6, n: int = 5) -> DataFrame:
    """Mean revenue per purchase (total over count) of the best n products, with brand."""
    ranked = top_n(_per_product(sales, min_purchases), n, [F.col("avg_sp").desc(), *_by_product_key()])
    return ranked.select("avg_sp", "brand")


_CATEGORY_KEYS_SQL = """, category_keys AS (
  SELECT category_code, row_number() OVER (ORDER BY category_code NULLS FIRST) AS category_id
  FROM (SELECT DISTINCT category_code FROM clean)
)
"""

_PRODUCT_KEYS_SQL = """, product_keys AS (
  SELECT product_id, brand, price,
         row_number() OVER (ORDER BY product_id NULLS FIRST, brand NULLS FIRST, price NULLS FIRST)
           AS product_key
  FROM (SELECT DISTINCT product_id, brand, price FROM clean)
)
"""

TOP_CATEGORY_BY_REVENUE_SQL = CLEAN_SALES_SQL + _CATEGORY_KEYS_SQL + """
SELECT CAST(sum(b.price) AS DECIMAL(20,2)) AS tot_rev, CAST(k.category_id AS BIGINT) AS category_id,
       b.category_code
FROM buys b JOIN category_keys k ON b.category_code = k.category_code
GROUP BY k.category_id, b.category_code
ORDER BY tot_rev DESC, category_id LIMIT 1
"""

MOST_RETURNED_CATEGORIES_SQL = CLEAN_SALES_SQL + _CATEGORY_KEYS_SQL + """
SELECT CAST(k.category_id AS BIGINT) AS category_id, r.category_code, CAST(count(*) AS BIGINT) AS fre
FROM rets r JOIN category_keys k ON r.category_code = k.category_code
GROUP BY k.category_id, r.category_code
ORDER BY fre DESC, category_id LIMIT 3
"""

KPI_MOST_RETURNED_CATEGORY_SQL = CLEAN_SALES_SQL + _CATEGORY_KEYS_SQL + """
SELECT CAST(k.category_id AS BIGINT) AS category_id, r.category_code,
       CAST(count(*) AS BIGINT) AS return_count
FROM rets r JOIN category_keys k ON r.category_code = k.category_code
GROUP BY k.category_id, r.category_code
ORDER BY return_count DESC, category_id LIMIT 1
"""

TOP_BRANDS_SQL = CLEAN_SALES_SQL + """
SELECT brand, CAST(count(*) AS BIGINT) AS nop FROM buys
GROUP BY brand ORDER BY nop DESC, brand LIMIT 5
"""

TOP_PRODUCTS_BY_AVG_PRICE_SQL = CLEAN_SALES_SQL + _PRODUCT_KEYS_SQL + """
SELECT CAST(k.product_key AS BIGINT) AS product_key, b.brand, CAST(count(*) AS BIGINT) AS nop,
       CAST(min(b.price) AS DOUBLE) AS avg_sp
FROM buys b JOIN product_keys k
  ON b.product_id = k.product_id AND b.brand = k.brand AND b.price = k.price
GROUP BY k.product_key, b.brand
HAVING count(*) >= 5
ORDER BY avg_sp DESC, product_key LIMIT 5
"""

TOP_PRODUCTS_BY_UNIT_REVENUE_SQL = CLEAN_SALES_SQL + _PRODUCT_KEYS_SQL + """
SELECT avg_sp, brand FROM (
  SELECT k.product_key, b.brand, sum(b.cents) / count(*) / 100::DOUBLE AS avg_sp
  FROM buys b JOIN product_keys k
    ON b.product_id = k.product_id AND b.brand = k.brand AND b.price = k.price
  GROUP BY k.product_key, b.brand
  HAVING count(*) >= 6
) ORDER BY avg_sp DESC, product_key LIMIT 5
"""
