"""Audits find the faults injected into an otherwise healthy star."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from clickstar.operators import quality, star
from clickstar.operators.clean import clean_events
from tests.edge_log import edge_log

KEYS = ("user_id", "product_key", "category_id", "session_id", "date_id")


@pytest.fixture(scope="module")
def healthy(spark):
    return star.build_star(clean_events(edge_log(spark)))


def _damage_fact(fact):
    """Key i is NULL where sales_id % (7 + i) == 0, else missing where sales_id % (13 + i) == 1."""
    cols = []
    for i, c in enumerate(KEYS):
        missing = F.lit("missing") if c == "session_id" else F.lit(-1).cast("bigint")
        cols.append(
            F.when(F.col("sales_id") % (7 + i) == 0, F.lit(None))
            .when(F.col("sales_id") % (13 + i) == 1, missing)
            .otherwise(F.col(c))
            .alias(c)
        )
    return fact.select("sales_id", *cols, "price", "event_type")


def _expected(ids):
    nulls = {c: sum(1 for s in ids if s % (7 + i) == 0) for i, c in enumerate(KEYS)}
    missing = {c: sum(1 for s in ids if s % (7 + i) != 0 and s % (13 + i) == 1) for i, c in enumerate(KEYS)}
    null_rows = sum(1 for s in ids if any(s % (7 + i) == 0 for i in range(5)))
    return nulls, missing, null_rows


def test_healthy_star_is_clean(healthy):
    report = {r.check_name: r.violations for r in quality.warehouse_audit(healthy).collect()}
    assert len(report) == 28 and set(report.values()) == {0}
    assert quality.audit_passed(quality.warehouse_audit(healthy)).first().passed


def test_damaged_fact(healthy):
    damaged = dataclasses.replace(healthy, fact_sales=_damage_fact(healthy.fact_sales))
    ids = [r.sales_id for r in healthy.fact_sales.collect()]
    nulls, missing, null_rows = _expected(ids)
    fk = {r.constraint_name: r.violations for r in quality.dq_foreign_keys(damaged).collect()}
    assert fk == {
        "fk_user": missing["user_id"],
        "fk_product": missing["product_key"],
        "fk_category": missing["category_id"],
        "fk_session": missing["session_id"],
        "fk_date": missing["date_id"],
    }
    for which, (column, _dim) in quality.ORPHAN_CHECKS.items():
        got = quality.dq_orphan(damaged, which).first().orphans
        assert got == nulls[column] + missing[column], which
    counts = quality.dq_null_counts(damaged.fact_sales).first()
    assert counts.total_rows == len(ids)
    assert (counts.null_users, counts.null_products, counts.null_categories, counts.null_sessions, counts.null_dates) == (
        nulls["user_id"],
        nulls["product_key"],
        nulls["category_id"],
        nulls["session_id"],
        nulls["date_id"],
    )
    assert counts.null_prices == 0 and counts.null_event_types == 0
    assert quality.dq_null_key_rows(damaged.fact_sales).count() == null_rows
    assert not quality.audit_passed(quality.warehouse_audit(damaged)).first().passed


def test_damaged_dimensions(healthy):
    def with_repeat(df):
        return df.unionByName(df.limit(1))

    cats = healthy.dim_category
    null_key = cats.limit(1).select(F.lit(None).cast("bigint").alias("category_id"), F.lit("extra.code").alias("category_code"))
    second_null_code = cats.limit(1).select(F.lit(99).cast("bigint").alias("category_id"), F.lit(None).cast("string").alias("category_code"))
    damaged = dataclasses.replace(
        healthy,
        dim_users=with_repeat(healthy.dim_users),
        dim_products=with_repeat(healthy.dim_products),
        dim_category=cats.unionByName(null_key).unionByName(second_null_code),
        dim_sessions=with_repeat(healthy.dim_sessions),
        dim_date=with_repeat(healthy.dim_date),
    )
    got = {(r.table_name, r.key_name): r.violations for r in quality.dq_unique_keys(damaged).collect()}
    assert got[("dim_users", "user_key")] == 2 and got[("dim_users", "user_id")] == 2
    assert got[("dim_products", "product_key")] == 2 and got[("dim_products", "product_id,brand,price")] == 2
    assert got[("dim_sessions", "session_id")] == 2
    assert got[("dim_date", "date_id")] == 2 and got[("dim_date", "full_date")] == 2
    # The NULL primary key counts; two NULL codes do not break the unique key.
    assert got[("dim_category", "category_id")] == 1
    assert got[("dim_category", "category_code")] == 0
    assert got[("fact_sales", "sales_id")] == 0
