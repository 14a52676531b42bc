"""Monthly and calendar questions over sales rows.

A row's month is the year and month of its event date.  Every question here
groups by a handful of calendar values, so the shuffle after Spark's partial
aggregation carries a few rows per task whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.exprs import day_name, exact_ratio, is_type, percent, top_n
from clickstar.operators.behavior import _half_up
from clickstar.operators.clean import CLEAN_SALES_SQL
from clickstar.operators.revenue import approx_distinct

def _ym() -> tuple[Column, Column]:
    return F.year("event_date").alias("year"), F.month("event_date").alias("month")


def _by_month() -> tuple[Column, Column]:
    return F.col("year").asc(), F.col("month").asc()


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Per month with any sales row: purchase rows, return rows and purchase revenue."""
    return sales.groupBy(*_ym()).agg(
        F.count_if(is_type("purchase")).alias("purchases"),
        F.count_if(is_type("return")).alias("returns"),
        F.sum(F.when(is_type("purchase"), F.col("price"))).cast("decimal(20,2)").alias("revenue"),
    )


def _monthly_purchases(sales: DataFrame) -> DataFrame:
    return sales.where(is_type("purchase")).groupBy(*_ym()).agg(
        F.count(F.lit(1)).alias("n_o_p"),
        F.sum("price").cast("decimal(20,2)").alias("tot_rev"),
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Purchase rows and revenue per month with a purchase, in time order."""
    return _monthly_purchases(sales).orderBy(*_by_month())


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Purchase revenue per month with a purchase, in time order."""
    return _monthly_purchases(sales).select("year", "month", F.col("tot_rev").alias("total_revenue")).orderBy(
        *_by_month()
    )


def top_month_by_purchases(sales: DataFrame, n: int = 1) -> DataFrame:
    """The n months with the most purchase rows, ties by the earlier month."""
    months = _monthly_purchases(sales).select("year", "month", F.col("n_o_p").alias("tot_pur"))
    return top_n(months, n, [F.col("tot_pur").desc(), *_by_month()])


def top_month_by_revenue(sales: DataFrame, n: int = 1) -> DataFrame:
    """The n months with the highest purchase revenue, ties by the earlier month."""
    months = _monthly_purchases(sales).select("year", "month", F.col("tot_rev").alias("monthly_revenue"))
    return top_n(months, n, [F.col("monthly_revenue").desc(), *_by_month()])


def active_dates(clean: DataFrame) -> DataFrame:
    """The distinct dates with any clean event (events without a time left out)."""
    return clean.where(F.col("event_time").isNotNull()).select(F.to_date("event_time").alias("event_date")).distinct()


def daily_avg_revenue(sales: DataFrame, clean: DataFrame, per_date: bool = False) -> DataFrame:
    """Each month's purchase revenue over its number of days with any clean event.

    Calendar days without events do not count.  With `per_date` the month's
    row repeats once per such date, as a join to the date table gives it.
    """
    revenue = _monthly_purchases(sales).select("year", "month", "tot_rev")
    dates = active_dates(clean).select(*_ym())
    days = dates.groupBy("year", "month").agg(F.count(F.lit(1)).alias("days"))
    out = revenue.join(days, ["year", "month"]).select(
        "year", "month", exact_ratio(F.col("tot_rev"), F.col("days"), 6).alias("monthly_avg_revenue")
    )
    if per_date:
        out = out.join(dates, ["year", "month"])
    return out.orderBy(*_by_month())


def monthly_return_rate(sales: DataFrame) -> DataFrame:
    """Per month with sales: returns as a percentage of purchases plus returns."""
    m = monthly_totals(sales)
    return m.select(
        F.col("year").alias("year_name"),
        F.col("month").alias("month_name"),
        percent(F.col("returns"), F.col("purchases") + F.col("returns"), 6).alias("return_rate"),
    ).orderBy("year_name", "month_name")


def monthly_purchase_vs_return(sales: DataFrame) -> DataFrame:
    """Per month with sales: purchase and return rows and their shares of all sales rows."""
    m = monthly_totals(sales)
    total = F.col("purchases") + F.col("returns")
    return m.select(
        "year",
        "month",
        "purchases",
        "returns",
        percent(F.col("purchases"), total, 6).alias("purchase_rate"),
        percent(F.col("returns"), total, 6).alias("return_rate"),
    ).orderBy(*_by_month())


def _heatmap_key(name: str) -> Column:
    if name == "month":
        return F.month("event_date").alias("month")
    if name == "weekday":
        return day_name("event_date").alias("weekday")
    raise ValueError(f"purchase_heatmap groups by month and/or weekday, not {name!r}")


def purchase_heatmap(sales: DataFrame, by: Sequence[str] = ("month", "weekday")) -> DataFrame:
    """Purchase rows by month of year (years pooled), weekday name, or both."""
    keys = [_heatmap_key(k) for k in by]
    return sales.where(is_type("purchase")).groupBy(*keys).agg(F.count(F.lit(1)).alias("purchases"))


def approx_daily_active_users(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct users per date of the clean log, estimated with an HLL sketch per date."""
    return (
        clean.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(approx_distinct("user_id", lg_config_k).alias("active_users_approx"))
    )


def brand_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Purchase rows and revenue per brand and month, for a brand trend chart.

    Only (brand, month) pairs with a purchase appear.  Ordered by month, then
    by revenue, highest first, then by brand.  The groups are brands times
    months, so partial aggregation leaves few rows per task to shuffle.
    """
    per_brand = sales.where(is_type("purchase")).groupBy("brand", *_ym()).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
    )
    return per_brand.select("brand", "year", "month", "purchases", "revenue").orderBy(
        *_by_month(), F.col("revenue").desc(), F.col("brand").asc()
    )


def _monthly_cohorts(active: DataFrame) -> DataFrame:
    """Cohort table of distinct (user_id, m) pairs, m a month number (year * 12 + month - 1).

    Per cohort (a user's first month) and per month `months_after` months on:
    the users active then and the cohort's size.  Each user has at most one
    row per calendar month, so the window that finds a user's first month is
    bounded by the span of the data, and the result is months times months.
    """
    first = F.min("m").over(Window.partitionBy("user_id"))
    since = active.select((F.col("m") - first).alias("months_after"), first.alias("cohort"))
    counts = since.groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_after", "users", size.alias("cohort_users"))


def _later_months(table: DataFrame, size_name: str, count_name: str, pct_name: str) -> DataFrame:
    return (
        table.where(F.col("months_after") >= 1)
        .select(
            F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
            (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
            F.col("months_after").cast("int").alias("months_after"),
            F.col("cohort_users").alias(size_name),
            F.col("users").alias(count_name),
            percent(F.col("users"), F.col("cohort_users")).alias(pct_name),
        )
        .orderBy("cohort_year", "cohort_month", "months_after")
    )


def repeat_buyer_cohorts(sales: DataFrame) -> DataFrame:
    """Buyers grouped by the month of their first purchase, and who bought again later.

    Per cohort (year and month of a buyer's first purchase) and per later
    month, `months_after` months on: the cohort's size, the number of its
    buyers with a purchase in that month, and their share in percent.  Only
    later months in which some cohort member bought appear.

    Purchases fold to distinct (buyer, month) pairs first, so map-side
    aggregation shrinks even a buyer with a third of all purchases to one row
    per month before the shuffle.
    """
    month_no = F.year("event_date") * 12 + F.month("event_date") - 1
    bought = sales.where(is_type("purchase")).select("user_id", month_no.alias("m")).distinct()
    return _later_months(_monthly_cohorts(bought), "cohort_buyers", "repeat_buyers", "repeat_pct")


def user_retention_by_month(clean: DataFrame) -> DataFrame:
    """Users grouped by the month of their first clean event, and who came back in later months.

    Any clean event with a time counts as activity (a view is enough), so this
    is retention of all visitors, where `repeat_buyer_cohorts` follows buyers
    only.  Per cohort and later month: the cohort's size, its users with any
    event in that month, and their share in percent.  Later months in which
    no cohort member was active are absent.  Events fold to distinct (user,
    month) pairs with map-side aggregation before any shuffle.
    """
    month_no = F.year("event_time") * 12 + F.month("event_time") - 1
    active = clean.where(F.col("event_time").isNotNull()).select("user_id", month_no.alias("m")).distinct()
    return _later_months(_monthly_cohorts(active), "cohort_users", "retained_users", "retention_pct")


MONTHLY_SALES_SQL = CLEAN_SALES_SQL + """
SELECT CAST(year(event_date) AS INT) AS year, CAST(month(event_date) AS INT) AS month,
       CAST(count(*) AS BIGINT) AS n_o_p, CAST(sum(price) AS DECIMAL(20,2)) AS tot_rev
FROM buys GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_REVENUE_SQL = CLEAN_SALES_SQL + """
SELECT CAST(year(event_date) AS INT) AS year, CAST(month(event_date) AS INT) AS month,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue
FROM buys GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_MONTH_BY_PURCHASES_SQL = CLEAN_SALES_SQL + """
SELECT CAST(year(event_date) AS INT) AS year, CAST(month(event_date) AS INT) AS month,
       CAST(count(*) AS BIGINT) AS tot_pur
FROM buys GROUP BY 1, 2 ORDER BY tot_pur DESC, year, month LIMIT 1
"""

KPI_TOP_MONTH_SQL = CLEAN_SALES_SQL + """
SELECT CAST(year(event_date) AS INT) AS year, CAST(month(event_date) AS INT) AS month,
       CAST(sum(price) AS DECIMAL(20,2)) AS monthly_revenue
FROM buys GROUP BY 1, 2 ORDER BY monthly_revenue DESC, year, month LIMIT 1
"""

DAILY_AVG_REVENUE_SQL = CLEAN_SALES_SQL + """
, rev AS (
  SELECT year(event_date) AS y, month(event_date) AS m, sum(cents) AS cents FROM buys GROUP BY 1, 2
), days AS (
  SELECT year(d) AS y, month(d) AS m, count(*) AS n
  FROM (SELECT DISTINCT CAST(event_time AS DATE) AS d FROM clean WHERE event_time IS NOT NULL)
  GROUP BY 1, 2
)
SELECT CAST(rev.y AS INT) AS year, CAST(rev.m AS INT) AS month,
       ((2 * cents * 10000 + n) // (2 * n)) / 1000000::DOUBLE AS monthly_avg_revenue
FROM rev JOIN days USING (y, m) ORDER BY 1, 2
"""

MONTHLY_RETURN_RATE_SQL = CLEAN_SALES_SQL + """
SELECT CAST(year(event_date) AS INT) AS year_name, CAST(month(event_date) AS INT) AS month_name,
       ((2 * 100000000 * count(*) FILTER (WHERE event_type = 'return') + count(*))
        // (2 * count(*))) / 1000000::DOUBLE AS return_rate
FROM sales GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_PURCHASE_VS_RETURN_SQL = CLEAN_SALES_SQL + """
SELECT CAST(year(event_date) AS INT) AS year, CAST(month(event_date) AS INT) AS month,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE event_type = 'return') AS BIGINT) AS returns,
       ((2 * 100000000 * count(*) FILTER (WHERE event_type = 'purchase') + count(*))
        // (2 * count(*))) / 1000000::DOUBLE AS purchase_rate,
       ((2 * 100000000 * count(*) FILTER (WHERE event_type = 'return') + count(*))
        // (2 * count(*))) / 1000000::DOUBLE AS return_rate
FROM sales GROUP BY 1, 2 ORDER BY 1, 2
"""

PURCHASE_HEATMAP_SQL = CLEAN_SALES_SQL + """
SELECT CAST(month(event_date) AS INT) AS month, dayname(event_date) AS weekday,
       CAST(count(*) AS BIGINT) AS purchases
FROM buys GROUP BY 1, 2
"""

BRAND_MONTHLY_REVENUE_SQL = CLEAN_SALES_SQL + """
SELECT brand, CAST(year(event_date) AS INT) AS year, CAST(month(event_date) AS INT) AS month,
       CAST(count(*) AS BIGINT) AS purchases, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM buys GROUP BY 1, 2, 3 ORDER BY year, month, revenue DESC, brand
"""

REPEAT_BUYER_COHORTS_SQL = CLEAN_SALES_SQL + f"""
, bought AS (
  SELECT DISTINCT user_id, year(event_date) * 12 + month(event_date) - 1 AS m FROM buys
), firsts AS (
  SELECT user_id, min(m) AS cohort FROM bought GROUP BY user_id
), counts AS (
  SELECT cohort, m - cohort AS months_after, count(*) AS buyers
  FROM bought JOIN firsts USING (user_id) GROUP BY 1, 2
)
SELECT CAST(c.cohort // 12 AS INT) AS cohort_year, CAST(c.cohort % 12 + 1 AS INT) AS cohort_month,
       CAST(c.months_after AS INT) AS months_after, CAST(s.buyers AS BIGINT) AS cohort_buyers,
       CAST(c.buyers AS BIGINT) AS repeat_buyers, {_half_up("100 * c.buyers", "s.buyers", 2)} AS repeat_pct
FROM counts c JOIN counts s ON s.cohort = c.cohort AND s.months_after = 0
WHERE c.months_after >= 1
ORDER BY 1, 2, 3
"""

USER_RETENTION_BY_MONTH_SQL = CLEAN_SALES_SQL + f"""
, active AS (
  SELECT DISTINCT user_id, year(event_time) * 12 + month(event_time) - 1 AS m
  FROM clean WHERE event_time IS NOT NULL
), firsts AS (
  SELECT user_id, min(m) AS cohort FROM active GROUP BY user_id
), counts AS (
  SELECT cohort, m - cohort AS months_after, count(*) AS users
  FROM active JOIN firsts USING (user_id) GROUP BY 1, 2
)
SELECT CAST(c.cohort // 12 AS INT) AS cohort_year, CAST(c.cohort % 12 + 1 AS INT) AS cohort_month,
       CAST(c.months_after AS INT) AS months_after, CAST(s.users AS BIGINT) AS cohort_users,
       CAST(c.users AS BIGINT) AS retained_users, {_half_up("100 * c.users", "s.users", 2)} AS retention_pct
FROM counts c JOIN counts s ON s.cohort = c.cohort AND s.months_after = 0
WHERE c.months_after >= 1
ORDER BY 1, 2, 3
"""
