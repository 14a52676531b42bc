"""How shoppers get to a purchase: ordered funnels per product, and categories that lead to sales."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.exprs import is_type, percent
from clickstar.operators.clean import sales_events


def ordered_funnel(clean: DataFrame, days: int = 7) -> DataFrame:
    """Per viewed product: users who viewed it, then put it in the cart, then bought it, within `days` of the view.

    Each user's rows of a product pass a small state machine in time order: it
    holds the latest view so far, and the latest view that a cart row followed.
    Later views always leave more time, so no other needs to be kept.  Rows of
    the same time count as in order.  A user's last row of a product holds what
    was reached, so that a task keeps no table of its users.
    """
    step = F.when(is_type("view"), 0).when(is_type("cart"), 1).when(is_type("purchase"), 2)
    rows = clean.where(F.col("event_time").isNotNull()).select("product_id", "user_id", "event_time", step.alias("step")).where("step is not null")
    in_order = Window.partitionBy("product_id", "user_id").orderBy("event_time", "step")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.withColumns(
        {"viewed": F.max(F.when(F.col("step") == 0, F.col("event_time"))).over(so_far), "last": F.lead("step").over(in_order).isNull()}
    )
    seen = seen.withColumn("carted", F.max(F.when(F.col("step") == 1, F.col("viewed"))).over(so_far))
    soon = lambda since: F.col("event_time") <= F.col(since) + F.expr(f"interval {int(days)} days")
    reached = lambda what: F.coalesce(F.bool_or(what).over(so_far), F.lit(False))
    users = seen.select(
        "product_id",
        "viewed",
        "last",
        reached((F.col("step") == 1) & soon("viewed")).alias("cart"),
        reached((F.col("step") == 2) & soon("carted")).alias("cart_buy"),
        reached((F.col("step") == 2) & soon("viewed")).alias("buy"),
    ).where("last and viewed is not null")
    counts = users.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("cart").alias("carters"), F.count_if("cart_buy").alias("cart_buyers"), F.count_if("buy").alias("buyers")
    )
    return counts.select(
        "*",
        percent("carters", "viewers").alias("view_to_cart_pct"),
        percent("cart_buyers", "carters").alias("cart_to_purchase_pct"),
        percent("buyers", "viewers").alias("view_to_purchase_pct"),
    )


def journey_steps(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counted steps of all sessions' journeys through categories, and the revenue of those sessions.

    Steps are (source, target, sold, steps): from a viewed category to the next,
    with null for the start and for the end, where `sold` tells a sale from an
    exit.  There are at most as many as pairs of categories.  A journey has the
    views of a session up to its last purchase, or all if there is none.
    """
    rows = sales_events(clean, ("view", "purchase"))
    bought = F.when(is_type("purchase"), F.col("event_time"))
    session = Window.partitionBy("user_session")
    views = rows.withColumn("last_purchase", F.max(bought).over(session)).where(is_type("view"))
    views = views.where(F.coalesce(F.col("event_time") <= F.col("last_purchase"), F.lit(True)))
    order = session.orderBy("event_time", "category_code")
    steps = views.select(
        "user_session",
        F.lag("category_code").over(order).alias("before"),
        F.col("category_code").alias("here"),
        F.lead("category_code").over(order).alias("after"),
        F.col("last_purchase").isNotNull().alias("sold"),
    )
    arrivals = steps.groupBy(F.col("before").alias("source"), F.col("here").alias("target")).agg(F.count(F.lit(1)).alias("steps"))
    ends = steps.where("after is null").groupBy(F.col("here").alias("source"), "sold").agg(F.count(F.lit(1)).alias("steps"))
    counted = arrivals.select("source", "target", F.lit(False).alias("sold"), "steps").union(
        ends.select("source", F.lit(None).cast("string"), "sold", "steps")
    )
    sales = rows.where(is_type("purchase")).groupBy("user_session").agg(F.sum("price").alias("price"))
    revenue = sales.join(views.select("user_session"), "user_session", "left_semi").agg(F.sum("price").alias("revenue"))
    return counted, revenue


def removal_effects(steps: list[tuple[str | None, str | None, bool, int]]) -> dict[str, float]:
    """By what share fewer walks reach a sale if every step into a category ends there, for each category.

    The expected visits of all categories solve one system of linear equations.
    A category is reached with the chance of a visit from the start over that of
    a return, and from there a sale follows with its own chance; removing it takes
    away just these walks.
    """
    names = sorted({x[1] for x in steps if x[1] is not None})
    place = {name: k for k, name in enumerate(names)}
    moves, start, sale = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    leaving, started = np.zeros(len(names)), 0
    for source, target, sold, count in steps:
        if source is None:
            start[place[target]] += count
            started += count
            continue
        leaving[place[source]] += count
        if target is None:
            sale[place[source]] += count * sold
        else:
            moves[place[source], place[target]] += count
    if not names:
        return {}
    visits = np.linalg.inv(np.eye(len(names)) - moves / leaving[:, None])
    sells = visits @ (sale / leaving)
    first = start / started
    total = first @ sells
    reached = first @ visits / np.diag(visits)
    return dict(zip(names, (reached * sells / total if total else np.zeros(len(names))).tolist(), strict=True))


def category_credit(clean: DataFrame) -> DataFrame:
    """What each viewed category contributes to sales: category_code, removal_effect and credit.

    Journeys form a Markov chain.  Its step counts, at most one row for each pair
    of categories however long the log, are solved in one place; `credit` shares
    out the journeys' revenue by removal effect.
    """
    steps, revenue = journey_steps(clean)
    effects = removal_effects([tuple(x) for x in steps.collect()])
    total, amount = sum(effects.values()), float(revenue.first()[0] or 0)
    rows = [(name, effect, amount * effect / total if total else 0.0) for name, effect in effects.items()]
    return clean.sparkSession.createDataFrame(rows, "category_code string, removal_effect double, credit double")


ORDERED_FUNNEL_SQL = """
WITH r AS (
  SELECT DISTINCT product_id, user_id, event_time, event_type FROM shop_events
  WHERE event_type IN ('view', 'cart', 'purchase') AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), v AS (SELECT * FROM r WHERE event_type = 'view'), c AS (SELECT * FROM r WHERE event_type = 'cart'),
p AS (SELECT * FROM r WHERE event_type = 'purchase'),
viewers AS (SELECT product_id, count(DISTINCT user_id) AS viewers FROM v GROUP BY 1),
carters AS (
  SELECT v.product_id, count(DISTINCT v.user_id) AS carters FROM v JOIN c
    ON c.product_id = v.product_id AND c.user_id = v.user_id
   AND c.event_time >= v.event_time AND c.event_time <= v.event_time + INTERVAL 168 HOUR GROUP BY 1
), cart_buyers AS (
  SELECT v.product_id, count(DISTINCT v.user_id) AS cart_buyers FROM v JOIN c
    ON c.product_id = v.product_id AND c.user_id = v.user_id AND c.event_time >= v.event_time
  JOIN p ON p.product_id = v.product_id AND p.user_id = v.user_id
   AND p.event_time >= c.event_time AND p.event_time <= v.event_time + INTERVAL 168 HOUR GROUP BY 1
), buyers AS (
  SELECT v.product_id, count(DISTINCT v.user_id) AS buyers FROM v JOIN p
    ON p.product_id = v.product_id AND p.user_id = v.user_id
   AND p.event_time >= v.event_time AND p.event_time <= v.event_time + INTERVAL 168 HOUR GROUP BY 1
), n AS (
  SELECT product_id, viewers, coalesce(carters, 0) AS carters, coalesce(cart_buyers, 0) AS cart_buyers, coalesce(buyers, 0) AS buyers
  FROM viewers LEFT JOIN carters USING (product_id) LEFT JOIN cart_buyers USING (product_id) LEFT JOIN buyers USING (product_id)
)
SELECT *, floor(10000.0 * carters / viewers + 0.5)::DOUBLE / 100 AS view_to_cart_pct,
       floor(10000.0 * cart_buyers / nullif(carters, 0) + 0.5)::DOUBLE / 100 AS cart_to_purchase_pct,
       floor(10000.0 * buyers / viewers + 0.5)::DOUBLE / 100 AS view_to_purchase_pct
FROM n
"""
