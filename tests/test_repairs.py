"""Sales repaired from the log also reach the sales fact, with their prices and keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickstar.plans import jobs
from clickstar.sources.store import published
from tests.conftest import data_dir


def test_the_fact_keeps_repaired_sales(spark):
    source = data_dir("sf0.001")
    repaired = jobs.repaired_sales(spark, source)
    fact = published(spark, "repaired_warehouse").read("fact_sales")
    gained = repaired.where("in_fact").count()
    assert gained > 0
    assert fact.count() == jobs.shop_sales(spark, source).count() + gained
    assert fact.where(F.greatest(*[F.col(c).isNull().cast("int") for c in fact.columns]) > 0).count() == 0
