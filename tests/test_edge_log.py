"""Golden answers on the edge-case log: each fixes one reading of a rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clickstar.operators import behavior, dashboard, products, returns, revenue, star, trends
from clickstar.operators.clean import clean_events, clean_events_strict, sales_frame
from tests.edge_log import edge_log

D = dt.date


@pytest.fixture(scope="module")
def clean(spark):
    return clean_events(edge_log(spark))


@pytest.fixture(scope="module")
def sales(clean):
    return sales_frame(clean)


@pytest.fixture(scope="module")
def built(clean):
    return star.build_star(clean)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_row_counts(built):
    counts = {name: df.count() for name, df in built.tables().items()}
    assert counts == {
        "clean_events": 30,
        "dim_users": 9,
        "dim_products": 6,
        "dim_category": 4,
        "dim_sessions": 16,
        "dim_date": 10,
        "fact_sales": 20,
    }


def test_sunday_weeks(built):
    weeks = {r.full_date: r.week for r in built.dim_date.collect()}
    assert weeks[D(2023, 12, 31)] == 53
    assert weeks[D(2024, 1, 1)] == 0 and weeks[D(2024, 1, 6)] == 0
    assert weeks[D(2024, 1, 7)] == 1
    assert weeks[D(2024, 2, 29)] == 8
    days = {r.full_date: (r.weekday, r.weekend_flag) for r in built.dim_date.collect()}
    assert days[D(2024, 1, 6)] == ("Saturday", True)
    assert days[D(2024, 2, 29)] == ("Thursday", False)


def test_keys_follow_natural_order(built):
    cats = [(r.category_id, r.category_code) for r in built.dim_category.orderBy("category_id").collect()]
    assert cats == [(1, None), (2, "home.kitchen.pan"), (3, "home.lamp"), (4, "tech.phone")]
    ids = sorted(r.sales_id for r in built.fact_sales.collect())
    assert ids == list(range(1, 21))


def test_revenue_questions(sales):
    assert one(revenue.total_revenue(sales)).total_revenue == Decimal("2047.50")
    assert one(revenue.purchasing_users(sales)).purchasing_users == 5
    assert one(revenue.revenue_per_buyer(sales)).revenue_per_buyer == 409.5
    spenders = [(r.user_id, r.money_spent) for r in revenue.top_spenders(sales, 5).collect()]
    assert spenders == [(1, Decimal("1150.00")), (9, Decimal("600.00")), (6, Decimal("197.50")),
                        (2, Decimal("60.00")), (7, Decimal("40.00"))]
    aov = [(r.user_id, r.aov) for r in revenue.top_users_by_aov(sales).collect()]
    assert aov == [(9, 600.0), (1, 575.0), (6, 32.916667), (2, 20.0), (7, 20.0)]


def test_viewers(clean):
    r = one(behavior.viewers_without_purchase(clean))
    assert (r.viewers, r.viewed_not_purchased, r.view_only) == (4, 2, 1)


def test_product_rankings(clean, sales, built):
    r = one(products.top_category_by_revenue(sales, built.dim_category))
    assert (r.category_code, r.tot_rev, r.category_id) == ("tech.phone", Decimal("1750.00"), 4)
    brands = [(r.brand, r.nop) for r in products.top_brands(sales).collect()]
    assert brands[:3] == [("bolt", 6), ("cole, inc", 5), ("acme", 3)]
    by_avg = products.top_products_by_avg_price(sales, built.dim_products).collect()
    assert [(r.brand, r.avg_sp, r.nop) for r in by_avg] == [("cole, inc", 35.5, 5), ("bolt", 20.0, 6)]
    by_unit = products.top_products_by_unit_revenue(sales).collect()
    assert [(r.avg_sp, r.brand) for r in by_unit] == [(20.0, "bolt")]


def test_monthly(clean, sales):
    m = [(r.year, r.month, r.n_o_p, r.tot_rev) for r in trends.monthly_sales(sales).collect()]
    assert m == [(2023, 12, 1, Decimal("600.00")), (2024, 1, 6, Decimal("1230.00")), (2024, 2, 7, Decimal("217.50"))]
    r = one(trends.top_month_by_purchases(sales))
    assert (r.year, r.month, r.tot_pur) == (2024, 2, 7)
    r = one(trends.top_month_by_revenue(sales))
    assert (r.year, r.month, r.monthly_revenue) == (2024, 1, Decimal("1230.00"))
    avg = [r.monthly_avg_revenue for r in trends.daily_avg_revenue(sales, clean).collect()]
    assert avg == [600.0, 246.0, 108.75]
    rates = [(r.year_name, r.month_name, r.return_rate) for r in trends.monthly_return_rate(sales).collect()]
    assert rates == [(2023, 12, 0.0), (2024, 1, 33.333333), (2024, 2, 22.222222), (2024, 3, 100.0)]


def test_repeat_buying(sales):
    assert one(behavior.repeat_purchase_rate(sales)).repeat_purchase_rate == 0.8
    assert one(behavior.repeat_rate_by_join(sales)).repeat_purchase_rate == 0.8
    r = one(behavior.customer_stickiness(sales))
    assert (r.customer_stickiness_percentage, r.repeat_user_pct) == (216.666667, 66.666667)
    assert one(behavior.avg_days_between_purchases(sales)).avg_days_between_purchases == 6.11


def test_first_last(sales):
    got = {r.user_id: (r.first_purchase, r.most_recent_purchase) for r in behavior.first_last_purchase(sales).collect()}
    assert got == {
        1: (D(2023, 12, 31), D(2024, 1, 1)),
        2: (D(2024, 1, 6), D(2024, 1, 20)),
        6: (D(2024, 2, 10), D(2024, 2, 29)),
        7: (D(2024, 1, 20), D(2024, 2, 10)),
        9: (D(2024, 1, 6), D(2024, 1, 6)),
    }


def test_rates(clean):
    assert one(behavior.conversion_rate(clean)).conversion_rate == 340.0
    assert one(behavior.return_rate(clean)).return_rate == 35.29
    f = one(behavior.funnel(clean))
    assert (f.viewed_users, f.carted_users, f.purchased_users) == (4, 2, 6)
    assert (f.view_to_cart_pct, f.cart_to_purchase_pct, f.view_to_purchase_pct) == (50.0, 300.0, 150.0)


def test_returns_and_segments(sales, built):
    assert [r.r_id for r in returns.purchased_then_returned(sales).collect()] == [2]
    assert [r.user_id for r in returns.high_value_low_return(sales).collect()] == [1]
    top = products.most_returned_categories(sales, built.dim_category).collect()
    assert [(r.category_code, r.fre) for r in top] == [("home.lamp", 5), ("tech.phone", 1)]


def test_dashboard_counts(clean, sales):
    assert one(revenue.sales_users(sales)).total_users == 6
    c = one(revenue.sales_counts(sales))
    assert (c.total_purchases, c.total_returns) == (14, 6)
    card = one(dashboard.kpi_cards(clean, sales))
    assert card.total_revenue == Decimal("2047.50")
    assert (card.conversion_rate, card.return_rate, card.avg_order_value) == (340.0, 35.29, 409.5)
    assert (card.top_brand, card.top_category) == ("bolt", "tech.phone")


def test_readme_variants(spark, clean):
    raw = edge_log(spark)
    assert clean_events_strict(raw, dedupe=True, drop_nulls=False).count() == 29
    assert clean_events_strict(raw).count() == 25
    assert star.fact_events(clean).count() == 26
    sessions = {r.user_id: r.sessions for r in behavior.sessions_per_user(clean).collect()}
    assert [sessions[u] for u in range(1, 10)] == [1, 3, 2, 1, 1, 2, 3, 1, 2]
    heat = {(r.month, r.weekday): r.purchases for r in trends.purchase_heatmap(sales_frame(clean)).collect()}
    assert heat == {(1, "Monday"): 1, (1, "Saturday"): 5, (2, "Thursday"): 1, (2, "Saturday"): 6, (12, "Sunday"): 1}


def test_empty_log(spark):
    empty = clean_events(edge_log(spark).limit(0))
    s = sales_frame(empty)
    assert one(revenue.total_revenue(s)).total_revenue is None
    assert one(revenue.purchasing_users(s)).purchasing_users == 0
    assert one(revenue.revenue_per_buyer(s)).revenue_per_buyer is None
    assert one(behavior.conversion_rate(empty)).conversion_rate is None
    card = one(dashboard.kpi_cards(empty, s))
    assert card.top_brand is None and card.total_revenue is None


def test_session_conversion(clean):
    got = [(r.year, r.month, r.viewed_sessions, r.converted_sessions, r.session_conversion_pct)
           for r in behavior.session_conversion(clean).collect()]
    assert got == [
        (2023, 12, 1, 1, 100.0),
        (2024, 1, 3, 1, 33.33),
        (2024, 2, 0, 0, None),
        (2024, 3, 0, 0, None),
        (2024, 4, 1, 0, 0.0),
    ]


def test_session_funnel_by_month(clean):
    got = [tuple(r) for r in behavior.session_funnel_by_month(clean).collect()]
    assert got == [
        (2023, 12, 1, 1, 1, 1, 100.0, 100.0, 100.0),
        (2024, 1, 10, 3, 1, 5, 33.33, 500.0, 166.67),
        (2024, 2, 3, 0, 0, 3, None, None, None),
        (2024, 3, 1, 0, 0, 0, None, None, None),
        (2024, 4, 1, 1, 0, 0, 0.0, None, 0.0),
    ]


def test_category_return_share(sales):
    got = [(r.category_code, r.purchases, r.returns, r.return_pct) for r in returns.category_return_share(sales).collect()]
    assert got == [("home.lamp", 6, 5, 83.33), ("tech.phone", 3, 1, 33.33), ("home.kitchen.pan", 5, 0, 0.0)]


def test_repeat_buyer_cohorts_by_brute_force(sales):
    months = {}
    for r in sales.where("event_type = 'purchase'").collect():
        months.setdefault(r.user_id, set()).add(r.event_date.year * 12 + r.event_date.month - 1)
    cohorts = {}
    for ms in months.values():
        first = min(ms)
        cohorts.setdefault(first, []).append({m - first for m in ms})
    want = []
    for first, members in sorted(cohorts.items()):
        later = sorted({k for ks in members for k in ks if k >= 1})
        for k in later:
            again = sum(k in ks for ks in members)
            pct = float((Decimal(100 * again) / len(members)).quantize(Decimal("0.01"), "ROUND_HALF_UP"))
            want.append((first // 12, first % 12 + 1, k, len(members), again, pct))
    got = [tuple(r) for r in trends.repeat_buyer_cohorts(sales).collect()]
    assert want and got == want


def test_user_retention_by_month_by_brute_force(clean):
    months = {}
    for r in clean.where("event_time IS NOT NULL").collect():
        months.setdefault(r.user_id, set()).add(r.event_time.year * 12 + r.event_time.month - 1)
    cohorts = {}
    for ms in months.values():
        first = min(ms)
        cohorts.setdefault(first, []).append({m - first for m in ms})
    want = []
    for first, members in sorted(cohorts.items()):
        later = sorted({k for ks in members for k in ks if k >= 1})
        for k in later:
            back = sum(k in ks for ks in members)
            pct = float((Decimal(100 * back) / len(members)).quantize(Decimal("0.01"), "ROUND_HALF_UP"))
            want.append((first // 12, first % 12 + 1, k, len(members), back, pct))
    got = [tuple(r) for r in trends.user_retention_by_month(clean).collect()]
    assert want and got == want
    # User 1 starts in December 2023 and comes back in January; users 3 and 7 span several months.
    assert (2023, 12, 1, 1, 1, 100.0) in got


def test_brand_monthly_revenue(sales):
    totals = {}
    for r in sales.where("event_type = 'purchase'").collect():
        key = (r.brand, r.event_date.year, r.event_date.month)
        n, rev = totals.get(key, (0, Decimal(0)))
        totals[key] = (n + 1, rev + r.price)
    want = sorted(((b, y, m, n, rev) for (b, y, m), (n, rev) in totals.items()), key=lambda t: (t[1], t[2], -t[4], t[0]))
    got = [tuple(r) for r in trends.brand_monthly_revenue(sales).collect()]
    assert got == want
