"""Prices, baskets, the category tree, traced returns and lost sales, checked by hand on a few made-up events."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from clickstar.operators import catalog, late, quality, returns, star, trends
from clickstar.operators.clean import clean_events, sales_frame
from clickstar.sources.tables import LATE_EVENT_SCHEMA, RAW_EVENT_SCHEMA


def _event(day, hour, kind, product, price, user=1, session="s", code="a.b", brand="x"):
    time = day and datetime(2024, 1, day, hour)
    return (time, kind, product, 10, code, brand, price and Decimal(price), user, session)


@pytest.fixture(scope="module")
def log(spark):
    return lambda *rows: clean_events(spark.createDataFrame(list(rows), RAW_EVENT_SCHEMA).repartition(3))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_price_history(log):
    found = catalog.product_price_history(
        log(
            _event(1, 8, "view", 1, "5.00"),
            _event(1, 9, "view", 1, "4.00"),
            _event(1, 9, "cart", 1, "6.00"),  # the day's last price; the higher one of the same time counts
            _event(3, 9, "view", 1, "6.00"),
            _event(5, 9, "view", 1, "4.00"),
            _event(5, 9, "view", 1, "4.00"),
            _event(9, 9, "view", 1, "6.00"),  # comes back
            _event(9, 10, "view", 1, None),
            _event(None, 0, "view", 1, "1.00"),
            _event(2, 9, "view", 2, "0.00"),
        )
    )
    day = lambda n: date(2024, 1, n)
    assert _rows(found) == sorted(
        [
            (1, day(1), day(4), Decimal("6.00")),
            (1, day(5), day(8), Decimal("4.00")),
            (1, day(9), None, Decimal("6.00")),
            (2, day(2), None, Decimal("0.00")),
        ],
        key=repr,
    )


def test_baskets(log):
    buy = lambda product, session, **more: _event(1, 9, "purchase", product, "1.00", session=session, **more)
    found = catalog.products_bought_together(
        log(buy(1, "s"), buy(1, "s"), buy(2, "s"), buy(1, "t"), buy(2, "t"), buy(3, "t"), buy(2, "u"), buy(3, "v", brand=None), buy(1, "v"))
    )
    assert _rows(found) == [
        (1, 2, 2, 2 / 3, 2 / 3, 2 * 4 / 9),
        (1, 3, 1, 1 / 3, 1.0, 4 / 3),
        (2, 3, 1, 1 / 3, 1.0, 4 / 3),
    ]


def test_category_tree(log):
    found = catalog.category_tree_sales(
        log(
            _event(1, 9, "purchase", 1, "1.00", user=1, code="a.b"),
            _event(1, 9, "purchase", 1, "2.00", user=1, code="a.c"),
            _event(1, 9, "purchase", 1, "4.00", user=2, code="a"),
            _event(1, 9, "return", 1, "4.00", user=3, code="a.b"),
            _event(1, 9, "purchase", 1, "8.00", user=2, code=""),
            _event(1, 9, "return", 1, "8.00", user=2, code="z."),
            _event(1, 9, "purchase", 1, "9.00", user=2, code=None),
        )
    )
    assert _rows(found) == [
        ("", 1, 1, 1, Decimal("8.00"), 0),
        ("a", 1, 3, 2, Decimal("7.00"), 1),
        ("a.b", 2, 1, 1, Decimal("1.00"), 1),
        ("a.c", 2, 1, 1, Decimal("2.00"), 0),
        ("z", 1, 0, 0, Decimal("0.00"), 1),
        ("z.", 2, 0, 0, Decimal("0.00"), 1),
    ]


def test_traced_returns(log):
    back = _event(5, 9, "return", 1, "3.00", session="t")
    found = returns.returns_traced_to_purchases(
        log(
            _event(1, 9, "purchase", 1, "1.00"),
            _event(3, 23, "purchase", 1, "2.00"),
            _event(3, 23, "purchase", 1, "3.00"),
            _event(6, 9, "purchase", 1, "9.00"),
            back,
            back,
            _event(6, 9, "return", 1, "9.00"),
            _event(6, 9, "return", 2, "9.00"),
            _event(6, 9, "return", 1, "9.00", user=2),
        )
    )
    at = lambda day, hour: datetime(2024, 1, day, hour)
    traced = (1, 1, at(5, 9), Decimal("3.00"), at(3, 23), Decimal("3.00"), 2)
    nine = Decimal("9.00")
    expected = [traced, traced, (1, 1, at(6, 9), nine, at(6, 9), nine, 0), (1, 2, at(6, 9), nine, None, None, None), (2, 1, at(6, 9), nine, None, None, None)]
    assert _rows(found) == sorted(expected, key=repr)


def test_lost_sales(log):
    found = quality.sales_lost_to_nulls(
        log(
            _event(1, 9, "purchase", 1, "1.00"),
            _event(1, 9, "purchase", 1, "2.00", brand=None, session=None),
            _event(None, 9, "purchase", 1, None),
            _event(1, 9, "return", 1, "0.00", brand=""),
            _event(1, 9, "view", 1, "5.00", brand=None),
        )
    )
    assert _rows(found) == [
        ("purchase", "", 1, Decimal("1.00"), 33.33),
        ("purchase", "brand,user_session", 1, Decimal("2.00"), 66.67),
        ("purchase", "event_time,price", 1, Decimal("0.00"), 0.0),
        ("return", "", 1, Decimal("0.00"), None),
    ]


def test_restated_revenue(spark, log):
    buy = _event(1, 9, "purchase", 1, "3.00")
    new = _event(2, 9, "purchase", 1, "1.00")
    delivered = [(1, None, *buy), (1, None, *new), (1, None, *new), (2, None, *new), (2, None, *_event(2, 9, "return", 1, "1.00"))]
    deliveries = spark.createDataFrame(delivered, LATE_EVENT_SCHEMA)
    money = lambda x: Decimal(x).quantize(Decimal("0.01"))
    assert _rows(late.late_revenue_restatement(log(buy), deliveries)) == [(2024, 1, 1, money(3), 2, money(2), money(5), 66.67, 1)]


def test_product_categories_and_monthly_shares(log):
    clean = log(
        _event(1, 9, "purchase", 1, "1.00", code="b"),
        _event(1, 9, "view", 1, "1.00", code="a"),
        _event(1, 9, "view", 1, "1.00", code="a"),
        _event(1, 9, "return", 1, "2.00", code="b"),
        _event(2, 9, "purchase", 2, "1.00", code=None),
        _event(2, 9, "purchase", 2, "1.00", code="b"),
    )
    # Products by id, brand and price: 1, 2 and 3; categories: NULL is 1, a is 2 and b is 3.
    bridge = star.product_categories(clean, star.dim_products(clean), star.dim_category(clean))
    assert _rows(bridge.select("product_key", "category_id")) == [(1, 2), (1, 3), (2, 3), (3, 1), (3, 3)]
    month = trends.monthly_purchase_vs_return(sales_frame(clean)).collect()
    assert [tuple(x) for x in month] == [(2024, 1, 2, 1, 66.666667, 33.333333)]
