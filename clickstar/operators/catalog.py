"""What the log tells about the shop's range: prices over time, baskets, and sales along the category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.exprs import is_type
from clickstar.operators.clean import CLEAN_SALES_SQL, sales_events
from clickstar.sources.store import materialize


def product_price_history(clean: DataFrame) -> DataFrame:
    """Which price each product had, from which day to which: (product_id, valid_from, valid_to, price).

    A day's price is the last one seen that day (the highest, if several share
    the time).  A period lasts until the day before the next one starts, and the
    last has no end.  A price that comes back gets a new period.

    Rows are folded to one per product and day first, so the windows sort a
    product's days, never its events.
    """
    priced = clean.where(F.col("event_time").isNotNull() & F.col("price").isNotNull())
    daily = priced.groupBy("product_id", F.to_date("event_time").alias("valid_from")).agg(
        F.max(F.struct("event_time", "price"))["price"].alias("price")
    )
    days = Window.partitionBy("product_id").orderBy("valid_from")
    starts = daily.withColumn("before", F.lag("price").over(days)).where(~F.col("price").eqNullSafe(F.col("before")))
    return starts.select(
        "product_id", "valid_from", F.date_sub(F.lead("valid_from").over(days), 1).alias("valid_to"), "price"
    )


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of products bought in the same session, one row per pair with product_a < product_b.

    baskets counts the sessions with both, a_to_b and b_to_a are their shares of
    the sessions with one, and lift is how many times more there are than if the
    two sold independently.  Rare pairs count too.

    Baskets are stored once as distinct rows and joined on their session, so no
    basket is gathered in one row, and Spark can split a very large one.
    """
    buys = sales_events(clean, ("purchase",))
    baskets = materialize(buys.select("user_session", "product_id").distinct(), "baskets")
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "user_session")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    total = baskets.agg(F.count_distinct("user_session")).scalar()
    both = F.col("baskets").cast("double")
    return (
        pairs.join(holding.toDF("product_a", "with_a"), "product_a")
        .join(holding.toDF("product_b", "with_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets",
            (both / F.col("with_a")).alias("a_to_b"),
            (both / F.col("with_b")).alias("b_to_a"),
            (both * total / (F.col("with_a") * F.col("with_b"))).alias("lift"),
        )
    )


def category_tree_sales(clean: DataFrame) -> DataFrame:
    """Purchases, buyers, revenue and returns at every level of the dotted category path.

    A sale under a.b.c counts once each under a, a.b and a.b.c.  Empty parts are
    parts like others, so an empty code is a path of one level.

    Sales are summed per code and user before the paths are written out, and per
    path and user after, so buyers are counted without a distinct set per path.
    """
    figures = {
        "purchases": F.count_if(is_type("purchase")),
        "revenue": F.coalesce(F.sum(F.when(is_type("purchase"), F.col("price"))), F.lit(0)),
        "returns": F.count_if(is_type("return")),
    }
    per_user = sales_events(clean).groupBy("category_code", "user_id").agg(*[f.alias(c) for c, f in figures.items()])
    parts = F.split("category_code", r"\.")
    levels = per_user.withColumn("parts", parts).withColumn("level", F.explode(F.sequence(F.lit(1), F.size("parts"))))
    paths = levels.withColumn("path", F.array_join(F.slice("parts", F.lit(1), F.col("level")), "."))
    buyers = paths.groupBy("path", "level", "user_id").agg(*[F.sum(c).alias(c) for c in figures])
    return buyers.groupBy("path", "level").agg(
        F.sum("purchases").alias("purchases"),
        F.count_if(F.col("purchases") > 0).alias("buyers"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("returns").alias("returns"),
    )


PRODUCT_PRICE_HISTORY_SQL = CLEAN_SALES_SQL + """
, latest AS (
  SELECT product_id, CAST(event_time AS DATE) AS day, price,
         row_number() OVER (PARTITION BY product_id, CAST(event_time AS DATE) ORDER BY event_time DESC, price DESC) AS n
  FROM clean WHERE event_time IS NOT NULL AND price IS NOT NULL
), starts AS (
  SELECT product_id, day, price FROM latest WHERE n = 1
  QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY day)
)
SELECT product_id, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY product_id ORDER BY day) - 1 AS DATE) AS valid_to, price
FROM starts
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = CLEAN_SALES_SQL + """
, baskets AS (SELECT DISTINCT session_id, product_id FROM buys)
, holding AS (SELECT product_id, count(*)::DOUBLE AS n FROM baskets GROUP BY product_id)
, pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM baskets a JOIN baskets b ON a.session_id = b.session_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, baskets, baskets / a.n AS a_to_b, baskets / b.n AS b_to_a,
       baskets::DOUBLE * (SELECT count(DISTINCT session_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN holding a ON a.product_id = product_a JOIN holding b ON b.product_id = product_b
"""

CATEGORY_TREE_SALES_SQL = CLEAN_SALES_SQL + """
, levels AS (
  SELECT *, string_split(category_code, '.') AS parts, unnest(range(1, len(string_split(category_code, '.')) + 1)) AS level
  FROM sales
)
SELECT array_to_string(parts[1:level], '.') AS path, CAST(level AS INT) AS level,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE event_type = 'return') AS returns
FROM levels GROUP BY ALL
"""
