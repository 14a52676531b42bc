"""Customer behaviour: repeat buying, gaps between purchases, conversion and funnels.

Per-user questions aggregate once per user (partial aggregation in each task
first, so a very active account adds one row per task to the shuffle) and
then reduce the per-user rows to a handful of figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.exprs import exact_ratio, is_type, percent
from clickstar.operators.clean import CLEAN_SALES_SQL


def viewers_without_purchase(clean: DataFrame) -> DataFrame:
    """Viewers, viewers who never bought, and users whose clean rows are all views."""
    per_user = clean.groupBy("user_id").agg(
        F.bool_or(is_type("view")).alias("viewed"),
        F.bool_or(is_type("purchase")).alias("bought"),
        F.bool_and(is_type("view")).alias("only_viewed"),
    )
    return per_user.agg(
        F.count_if("viewed").alias("viewers"),
        F.count_if(F.col("viewed") & ~F.col("bought")).alias("viewed_not_purchased"),
        F.count_if("only_viewed").alias("view_only"),
    )


def purchases_per_user(sales: DataFrame) -> DataFrame:
    """Per buyer: number of purchase rows, repeats included."""
    return sales.where(is_type("purchase")).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def repeat_purchase_rate(sales: DataFrame) -> DataFrame:
    """Share, 0 to 1, of buyers with more than one purchase row; NULL without buyers."""
    return purchases_per_user(sales).agg(
        exact_ratio(F.count_if(F.col("n") > 1), F.count(F.lit(1)), 6).alias("repeat_purchase_rate")
    )


def repeat_rate_by_join(sales: DataFrame) -> DataFrame:
    """The repeat rate as the set of repeat buyers joined against all buyers.

    All buyers are the left side, so buyers without a repeat stay in the
    denominator.  Both sides come from one aggregate hash-partitioned by
    user_id, so the join reuses that exchange instead of shuffling again.
    """
    buyers = purchases_per_user(sales)
    repeaters = buyers.where(F.col("n") > 1).select(F.col("user_id").alias("repeat_user"))
    joined = buyers.join(repeaters, buyers["user_id"] == repeaters["repeat_user"], "left")
    return joined.agg(
        exact_ratio(F.count("repeat_user"), F.count(F.lit(1)), 6).alias("repeat_purchase_rate")
    )


def customer_stickiness(sales: DataFrame) -> DataFrame:
    """Purchases of repeat buyers per hundred sales users, and the share of repeat buyers.

    The first figure sums purchases, not users, so it can pass 100.  The
    denominator counts every user with a purchase or a return.
    """
    per_user = sales.groupBy("user_id").agg(F.count_if(is_type("purchase")).alias("p"))
    repeat = F.col("p") > 1
    return per_user.agg(
        exact_ratio(
            F.lit(100) * F.coalesce(F.sum(F.when(repeat, F.col("p"))), F.lit(0)), F.count(F.lit(1)), 6
        ).alias("customer_stickiness_percentage"),
        exact_ratio(F.lit(100) * F.count_if(repeat), F.count(F.lit(1)), 6).alias("repeat_user_pct"),
    )


def avg_days_between_purchases(sales: DataFrame) -> DataFrame:
    """Mean days between a user's consecutive purchases, pooled over all gaps.

    A user's gaps add up to their last purchase date minus their first, and
    there is one gap fewer than purchases, so the mean needs per-user min,
    max and count only: no window, no sort, and no single task holding a
    heavy user's whole history.
    """
    per_user = sales.where(is_type("purchase")).groupBy("user_id").agg(
        F.datediff(F.max("event_date"), F.min("event_date")).alias("span"),
        (F.count(F.lit(1)) - 1).alias("gaps"),
    )
    return per_user.agg(exact_ratio(F.sum("span"), F.sum("gaps"), 2).alias("avg_days_between_purchases"))


def first_last_purchase(sales: DataFrame) -> DataFrame:
    """Each buyer's first and most recent purchase date, ordered by user."""
    return (
        sales.where(is_type("purchase"))
        .groupBy("user_id")
        .agg(F.min("event_date").alias("first_purchase"), F.max("event_date").alias("most_recent_purchase"))
        .orderBy("user_id")
    )


def conversion_rate(clean: DataFrame, name: str = "conversion_rate") -> DataFrame:
    """Purchase rows per hundred view rows of the clean log; can pass 100."""
    rows = clean.where(is_type("view", "purchase"))
    return rows.agg(percent(F.count_if(is_type("purchase")), F.count_if(is_type("view")), 2).alias(name))


def return_rate(clean: DataFrame, name: str = "return_rate") -> DataFrame:
    """Return rows per hundred purchase rows of the clean log."""
    rows = clean.where(is_type("purchase", "return"))
    return rows.agg(percent(F.count_if(is_type("return")), F.count_if(is_type("purchase")), 2).alias(name))


def funnel(clean: DataFrame) -> DataFrame:
    """Users who ever viewed, carted or bought, and the percentages between stages.

    Stages are independent per-user flags with no order, session or product
    link, so a rate may pass 100.
    """
    per_user = (
        clean.where(is_type("view", "cart", "purchase"))
        .groupBy("user_id")
        .agg(
            F.bool_or(is_type("view")).alias("v"),
            F.bool_or(is_type("cart")).alias("c"),
            F.bool_or(is_type("purchase")).alias("p"),
        )
    )
    counts = per_user.agg(
        F.count_if("v").alias("viewed_users"),
        F.count_if("c").alias("carted_users"),
        F.count_if("p").alias("purchased_users"),
    )
    v, c, p = F.col("viewed_users"), F.col("carted_users"), F.col("purchased_users")
    return counts.select(
        v,
        c,
        p,
        percent(c, v).alias("view_to_cart_pct"),
        percent(p, c).alias("cart_to_purchase_pct"),
        percent(p, v).alias("view_to_purchase_pct"),
    )


def sessions_per_user(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL sessions per user of the clean log (0 if all are NULL)."""
    return clean.groupBy("user_id").agg(F.count_distinct("user_session").alias("sessions"))


def per_session(clean: DataFrame) -> DataFrame:
    """One row per (user, session id) of the clean log with a time: its first event and stage flags.

    Grouping on the pair aggregates partially in each task first, so a session
    with a very large share of the rows adds one row per task to the shuffle.
    """
    return (
        clean.where(F.col("user_session").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id", "user_session")
        .agg(
            F.min("event_time").alias("start"),
            F.bool_or(is_type("view")).alias("viewed"),
            F.bool_or(is_type("cart")).alias("carted"),
            F.bool_or(is_type("purchase")).alias("bought"),
        )
    )


def session_conversion(clean: DataFrame) -> DataFrame:
    """Per month: sessions with a view, those of them that also hold a purchase, and the share.

    A session is a (user, session id) pair of the clean log with a time; its
    month is that of its first event.  This is the session-level companion to
    the user-level funnel: a purchase counts only inside a session that
    viewed.  One row per month in which a session starts; the share is NULL
    where no session viewed.
    """
    monthly = per_session(clean).groupBy(F.year("start").alias("year"), F.month("start").alias("month")).agg(
        F.count_if("viewed").alias("viewed_sessions"),
        F.count_if(F.col("viewed") & F.col("bought")).alias("converted_sessions"),
    )
    return monthly.select(
        "year",
        "month",
        "viewed_sessions",
        "converted_sessions",
        percent(F.col("converted_sessions"), F.col("viewed_sessions")).alias("session_conversion_pct"),
    ).orderBy("year", "month")


def session_funnel_by_month(clean: DataFrame) -> DataFrame:
    """Per month of a session's first event: sessions, those that viewed, carted and bought, and stage shares.

    Sessions are as in ``session_conversion``.  Like the user-level funnel, the
    three stages are independent flags of the session (a session may buy
    without a cart row), so a share may pass 100; a share is NULL where its
    base stage has no session.  One row per month in which a session starts.
    """
    monthly = per_session(clean).groupBy(F.year("start").alias("year"), F.month("start").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("viewed").alias("viewed_sessions"),
        F.count_if("carted").alias("carted_sessions"),
        F.count_if("bought").alias("purchased_sessions"),
    )
    v, c, p = F.col("viewed_sessions"), F.col("carted_sessions"), F.col("purchased_sessions")
    return monthly.select(
        "year",
        "month",
        "sessions",
        v,
        c,
        p,
        percent(c, v).alias("view_to_cart_pct"),
        percent(p, c).alias("cart_to_purchase_pct"),
        percent(p, v).alias("view_to_purchase_pct"),
    ).orderBy("year", "month")


def _half_up(num: str, den: str, scale: int) -> str:
    return f"((2 * ({num}) * {10 ** scale} + ({den})) // NULLIF(2 * ({den}), 0)) / {10 ** scale}::DOUBLE"


VIEWERS_WITHOUT_PURCHASE_SQL = CLEAN_SALES_SQL + """
SELECT CAST(count(*) FILTER (WHERE v) AS BIGINT) AS viewers,
       CAST(count(*) FILTER (WHERE v AND NOT p) AS BIGINT) AS viewed_not_purchased,
       CAST(count(*) FILTER (WHERE only_v) AS BIGINT) AS view_only
FROM (SELECT user_id, bool_or(event_type = 'view') AS v, bool_or(event_type = 'purchase') AS p,
             bool_and(event_type = 'view') AS only_v
      FROM clean GROUP BY user_id)
"""

REPEAT_PURCHASE_RATE_SQL = CLEAN_SALES_SQL + f"""
SELECT {_half_up("count(*) FILTER (WHERE n > 1)", "count(*)", 6)} AS repeat_purchase_rate
FROM (SELECT user_id, count(*) AS n FROM buys GROUP BY user_id)
"""

CUSTOMER_STICKINESS_SQL = CLEAN_SALES_SQL + f"""
SELECT {_half_up("100 * coalesce(sum(p) FILTER (WHERE p > 1), 0)", "count(*)", 6)}
         AS customer_stickiness_percentage,
       {_half_up("100 * count(*) FILTER (WHERE p > 1)", "count(*)", 6)} AS repeat_user_pct
FROM (SELECT user_id, count(*) FILTER (WHERE event_type = 'purchase') AS p FROM sales GROUP BY user_id)
"""

AVG_DAYS_BETWEEN_PURCHASES_SQL = CLEAN_SALES_SQL + f"""
, gaps AS (
  SELECT event_date - lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date) AS gap
  FROM buys
)
SELECT {_half_up("sum(gap)", "count(gap)", 2)} AS avg_days_between_purchases FROM gaps
"""

FIRST_LAST_PURCHASE_SQL = CLEAN_SALES_SQL + """
SELECT user_id, min(event_date) AS first_purchase, max(event_date) AS most_recent_purchase
FROM buys GROUP BY user_id ORDER BY user_id
"""

CONVERSION_RATE_SQL = CLEAN_SALES_SQL + f"""
SELECT {_half_up("100 * count(*) FILTER (WHERE event_type = 'purchase')",
                 "count(*) FILTER (WHERE event_type = 'view')", 2)} AS conversion_rate
FROM clean
"""

KPI_CONVERSION_RATE_SQL = CONVERSION_RATE_SQL.replace("AS conversion_rate", "AS conversion_rate_percentage")

RETURN_RATE_SQL = CLEAN_SALES_SQL + f"""
SELECT {_half_up("100 * count(*) FILTER (WHERE event_type = 'return')",
                 "count(*) FILTER (WHERE event_type = 'purchase')", 2)} AS return_rate
FROM clean
"""

KPI_RETURN_RATE_SQL = RETURN_RATE_SQL.replace("AS return_rate", "AS return_rate_percentage")

FUNNEL_SQL = CLEAN_SALES_SQL + f"""
SELECT CAST(v AS BIGINT) AS viewed_users, CAST(c AS BIGINT) AS carted_users,
       CAST(p AS BIGINT) AS purchased_users,
       {_half_up("100 * c", "v", 2)} AS view_to_cart_pct,
       {_half_up("100 * p", "c", 2)} AS cart_to_purchase_pct,
       {_half_up("100 * p", "v", 2)} AS view_to_purchase_pct
FROM (
  SELECT count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS v,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') AS c,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS p
  FROM clean
)
"""

SESSIONS_PER_USER_SQL = CLEAN_SALES_SQL + """
SELECT user_id, CAST(count(DISTINCT user_session) AS BIGINT) AS sessions FROM clean GROUP BY user_id
"""

SESSION_CONVERSION_SQL = CLEAN_SALES_SQL + f"""
SELECT CAST(year(start) AS INT) AS year, CAST(month(start) AS INT) AS month,
       CAST(count(*) FILTER (WHERE viewed) AS BIGINT) AS viewed_sessions,
       CAST(count(*) FILTER (WHERE viewed AND bought) AS BIGINT) AS converted_sessions,
       {_half_up("100 * count(*) FILTER (WHERE viewed AND bought)", "count(*) FILTER (WHERE viewed)", 2)}
         AS session_conversion_pct
FROM (
  SELECT user_id, user_session, min(event_time) AS start,
         bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'purchase') AS bought
  FROM clean WHERE user_session IS NOT NULL AND event_time IS NOT NULL
  GROUP BY user_id, user_session
) GROUP BY 1, 2 ORDER BY 1, 2
"""

SESSION_FUNNEL_BY_MONTH_SQL = CLEAN_SALES_SQL + f"""
SELECT CAST(year(start) AS INT) AS year, CAST(month(start) AS INT) AS month,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE viewed) AS BIGINT) AS viewed_sessions,
       CAST(count(*) FILTER (WHERE carted) AS BIGINT) AS carted_sessions,
       CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS purchased_sessions,
       {_half_up("100 * count(*) FILTER (WHERE carted)", "count(*) FILTER (WHERE viewed)", 2)} AS view_to_cart_pct,
       {_half_up("100 * count(*) FILTER (WHERE bought)", "count(*) FILTER (WHERE carted)", 2)} AS cart_to_purchase_pct,
       {_half_up("100 * count(*) FILTER (WHERE bought)", "count(*) FILTER (WHERE viewed)", 2)} AS view_to_purchase_pct
FROM (
  SELECT user_id, user_session, min(event_time) AS start,
         bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'cart') AS carted,
         bool_or(event_type = 'purchase') AS bought
  FROM clean WHERE user_session IS NOT NULL AND event_time IS NOT NULL
  GROUP BY user_id, user_session
) GROUP BY 1, 2 ORDER BY 1, 2
"""
