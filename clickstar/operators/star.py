"""The star schema: five dimensions and the sales fact.

Dimensions hold the distinct values of the clean log, NULLs compared as
values, strings compared exactly.  Their surrogate keys run 1 to N in natural
order, NULLs first (see `keys`).  The fact resolves each sale to those keys.

Scale notes: each dimension is one partial aggregate, a shuffle of distinct
values only, and a range sort of that much smaller set.  The fact joins to
the product dimension on (product_id, brand, price); adaptive execution
broadcasts the dimensions that turn out small and splits skewed product keys
otherwise.  The fact keeps user_id and session_id as natural keys, which are
present in their dimensions by construction, so no join is spent on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.exprs import SALE_TYPES, day_name, sunday_week
from clickstar.operators.clean import sales_events
from clickstar.operators.keys import with_surrogate_key
from clickstar.sources.store import materialize

PRODUCT_COLUMNS = ("product_id", "brand", "price")
FACT_COLUMNS = (
    "sales_id",
    "user_id",
    "product_key",
    "category_id",
    "session_id",
    "date_id",
    "price",
    "event_type",
)
FACT_ORDER = FACT_COLUMNS[1:]


def dim_users(clean: DataFrame) -> DataFrame:
    """One row per distinct user; user_key 1 to N by user_id."""
    users = clean.select("user_id").distinct()
    return with_surrogate_key(users, ["user_id"], "user_key", "dim_users")


def dim_products(clean: DataFrame) -> DataFrame:
    """One row per distinct (product_id, brand, price); a price change is a new product."""
    products = clean.select(*PRODUCT_COLUMNS).distinct()
    return with_surrogate_key(products, list(PRODUCT_COLUMNS), "product_key", "dim_products")


def dim_category(clean: DataFrame) -> DataFrame:
    """One row per distinct category code, NULL included; a new surrogate category_id.

    The log's own category_id is not used.  The table is stored, so that Spark
    knows its size and can broadcast it to the log instead of shuffling the log.
    """
    codes = clean.select("category_code").distinct()
    return materialize(with_surrogate_key(codes, ["category_code"], "category_id", single_task=True), "dim_category")


def dim_sessions(clean: DataFrame) -> DataFrame:
    """The distinct non-NULL session ids."""
    return (
        clean.where(F.col("user_session").isNotNull())
        .select(F.col("user_session").alias("session_id"))
        .distinct()
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per date with a clean event, plus a NULL row if some event has no time.

    A calendar of observed dates only.  week counts Sunday-first weeks (0 to
    53); weekday is the English day name; Saturday and Sunday are the weekend.
    """
    dates = clean.select(F.to_date("event_time").alias("full_date")).distinct()
    keyed = with_surrogate_key(dates, ["full_date"], "date_id", single_task=True)
    d = F.col("full_date")
    return keyed.select(
        "date_id",
        "full_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        sunday_week(d).alias("week"),
        day_name(d).alias("weekday"),
        F.dayofweek(d).isin(1, 7).alias("weekend_flag"),
    )


def resolve_sales(
    clean: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    dates: DataFrame,
    event_types: tuple[str, ...] = SALE_TYPES,
) -> DataFrame:
    """Sales rows of `event_types` resolved to dimension keys, before sales_id.

    Dates are broadcast: they are at most one row per calendar day.
    """
    sales = sales_events(clean, event_types).select(
        "user_id",
        *PRODUCT_COLUMNS,
        "category_code",
        F.col("user_session").alias("session_id"),
        F.to_date("event_time").alias("full_date"),
        "event_type",
    )
    return (
        sales.join(products.select("product_key", *PRODUCT_COLUMNS), list(PRODUCT_COLUMNS))
        .join(categories.select("category_id", "category_code"), "category_code")
        .join(F.broadcast(dates.select("date_id", "full_date")), "full_date")
        .select(*FACT_ORDER)
    )


def fact_table(resolved: DataFrame, label: str = "fact_sales") -> DataFrame:
    """Number resolved sales 1 to N by all their columns; identical rows take consecutive ids."""
    return with_surrogate_key(resolved, list(FACT_ORDER), "sales_id", label)


@dataclass(frozen=True)
class Star:
    """The clean log, five dimensions and the sales fact."""

    clean_events: DataFrame
    dim_users: DataFrame
    dim_products: DataFrame
    dim_category: DataFrame
    dim_sessions: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    TABLES = (
        "clean_events",
        "dim_users",
        "dim_products",
        "dim_category",
        "dim_sessions",
        "dim_date",
        "fact_sales",
    )

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.TABLES}


def build_star(clean: DataFrame) -> Star:
    """Build all five dimensions and the fact from a clean log.

    The clean log is read once per dimension; pass a stored table (or a
    materialized frame) so each read is a pruned scan rather than a
    recomputation of the cleaning.  Keyed dimensions come back from the
    shared folder, so the fact joins read stored keys.
    """
    products = dim_products(clean)
    categories = dim_category(clean)
    dates = dim_date(clean)
    fact = fact_table(resolve_sales(clean, products, categories, dates))
    return Star(
        clean_events=clean,
        dim_users=dim_users(clean),
        dim_products=products,
        dim_category=categories,
        dim_sessions=dim_sessions(clean),
        dim_date=dates,
        fact_sales=fact,
    )


def fact_events(clean: DataFrame, star: Star | None = None) -> DataFrame:
    """A fact over all four event types, keyed like the sales fact."""
    products = star.dim_products if star else dim_products(clean)
    categories = star.dim_category if star else dim_category(clean)
    dates = star.dim_date if star else dim_date(clean)
    resolved = resolve_sales(clean, products, categories, dates, ("view", "cart", "purchase", "return"))
    return fact_table(resolved, "fact_events")


def product_categories(clean: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Bridge from each product key to every category key it was seen with.

    One row per distinct (product_id, brand, price, category_code) of the
    clean log; NULLs match NULLs in both lookups.
    """
    pairs = clean.select(*PRODUCT_COLUMNS, "category_code").distinct()
    p, c = products.alias("p"), categories.alias("c")
    joined = pairs.alias("x").join(
        p,
        (F.col("x.product_id") == F.col("p.product_id"))
        & F.col("x.brand").eqNullSafe(F.col("p.brand"))
        & F.col("x.price").eqNullSafe(F.col("p.price")),
    ).join(c, F.col("x.category_code").eqNullSafe(F.col("c.category_code")))
    return joined.select("p.product_key", "p.product_id", "p.brand", "c.category_id")


# Reference forms of the dimensions and facts, for tests on DuckDB.
_CLEAN_SQL = """
WITH clean AS (
  SELECT * FROM shop_events
  WHERE event_type IN ('view', 'cart', 'purchase', 'return')
    AND user_id IS NOT NULL AND product_id IS NOT NULL
)
"""

DIM_USERS_SQL = _CLEAN_SQL + """
SELECT CAST(row_number() OVER (ORDER BY user_id) AS BIGINT) AS user_key, user_id
FROM (SELECT DISTINCT user_id FROM clean)
"""

DIM_PRODUCTS_SQL = _CLEAN_SQL + """
SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, brand NULLS FIRST, price NULLS FIRST)
            AS BIGINT) AS product_key, product_id, brand, price
FROM (SELECT DISTINCT product_id, brand, price FROM clean)
"""

DIM_CATEGORY_SQL = _CLEAN_SQL + """
SELECT CAST(row_number() OVER (ORDER BY category_code NULLS FIRST) AS BIGINT) AS category_id, category_code
FROM (SELECT DISTINCT category_code FROM clean)
"""

DIM_SESSIONS_SQL = _CLEAN_SQL + """
SELECT DISTINCT user_session AS session_id FROM clean WHERE user_session IS NOT NULL
"""

DIM_DATE_SQL = _CLEAN_SQL + """
SELECT CAST(row_number() OVER (ORDER BY d NULLS FIRST) AS BIGINT) AS date_id, d AS full_date,
       CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
       CAST(strftime(d, '%U') AS INT) AS week, dayname(d) AS weekday,
       dayofweek(d) IN (0, 6) AS weekend_flag
FROM (SELECT DISTINCT CAST(event_time AS DATE) AS d FROM clean)
"""

_FACT_SQL = _CLEAN_SQL + """
, products AS (
  SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, brand NULLS FIRST, price NULLS FIRST)
           AS product_key, product_id, brand, price
  FROM (SELECT DISTINCT product_id, brand, price FROM clean)
), categories AS (
  SELECT row_number() OVER (ORDER BY category_code NULLS FIRST) AS category_id, category_code
  FROM (SELECT DISTINCT category_code FROM clean)
), dates AS (
  SELECT row_number() OVER (ORDER BY d NULLS FIRST) AS date_id, d
  FROM (SELECT DISTINCT CAST(event_time AS DATE) AS d FROM clean)
), resolved AS (
  SELECT e.user_id, p.product_key, c.category_id, e.user_session AS session_id, t.date_id,
         e.price, e.event_type
  FROM clean e
  JOIN products p ON e.product_id = p.product_id AND e.brand = p.brand AND e.price = p.price
  JOIN categories c ON e.category_code = c.category_code
  JOIN dates t ON CAST(e.event_time AS DATE) = t.d
  WHERE e.event_type IN ({types}) AND e.user_session IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY user_id, product_key, category_id, session_id, date_id,
                                        price, event_type) AS BIGINT) AS sales_id,
       user_id, CAST(product_key AS BIGINT) AS product_key, CAST(category_id AS BIGINT) AS category_id,
       session_id, CAST(date_id AS BIGINT) AS date_id, price, event_type
FROM resolved
"""

FACT_SALES_SQL = _FACT_SQL.replace("{types}", "'purchase', 'return'")

FACT_EVENTS_SQL = _FACT_SQL.replace("{types}", "'view', 'cart', 'purchase', 'return'")

PRODUCT_CATEGORIES_SQL = _CLEAN_SQL + """
, products AS (
  SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, brand NULLS FIRST, price NULLS FIRST)
           AS product_key, product_id, brand, price
  FROM (SELECT DISTINCT product_id, brand, price FROM clean)
), categories AS (
  SELECT row_number() OVER (ORDER BY category_code NULLS FIRST) AS category_id, category_code
  FROM (SELECT DISTINCT category_code FROM clean)
)
SELECT CAST(p.product_key AS BIGINT) AS product_key, p.product_id, p.brand,
       CAST(c.category_id AS BIGINT) AS category_id
FROM (SELECT DISTINCT product_id, brand, price, category_code FROM clean) x
JOIN products p ON x.product_id = p.product_id AND x.brand IS NOT DISTINCT FROM p.brand
               AND x.price IS NOT DISTINCT FROM p.price
JOIN categories c ON x.category_code IS NOT DISTINCT FROM c.category_code
"""
