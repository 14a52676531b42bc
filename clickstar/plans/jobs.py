"""One job per question or build step, each taking (spark, source_dir).

`source_dir` holds the shop's tables as Parquet files named after them
(shop_events.parquet, late_events.parquet, event_csv_lines.parquet).  Jobs
that store tables write them under a fresh folder in the cluster's shared
folder (`spark.checkpoint.dir`) and return what they stored, read back.  The
warehouse and dashboard builds then publish that folder, and later jobs find
the last build by `published(spark, "warehouse")` or `"dashboard"`.

Questions read the clean log's natural columns directly: the sales rows are
exactly the rows the sales fact keeps, so only questions that print a
surrogate key build the one dimension that key comes from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstar.operators import (
    behavior,
    catalog,
    collation,
    cubes,
    customers,
    dashboard,
    journeys,
    offers,
    pricing,
    products,
    quality,
    repairs,
    returns,
    revenue,
    star,
    trends,
    visitors,
)
from clickstar.operators.clean import clean_events as clean_rule
from clickstar.operators.clean import clean_events_strict as strict_rule
from clickstar.operators.clean import sales_frame
from clickstar.operators.late import LATE_COLUMNS
from clickstar.operators.late import late_revenue_restatement as restate_revenue
from clickstar.operators.star import Star
from clickstar.plans import dashboard as dashboards
from clickstar.plans import warehouse
from clickstar.plans.catalog import write_catalog
from clickstar.plans.incremental import IncrementalWarehouse
from clickstar.sources.csv_lines import parse_csv_lines
from clickstar.sources.store import TableStore, input_version, materialize, new_run_dir, publish, shared_dir
from clickstar.sources.tables import (
    LATE_EVENT_SCHEMA,
    RAW_EVENT_SCHEMA,
    read_csv_lines,
    read_late_events,
    read_shop_events,
    stream_table,
    table_path,
)
from clickstar.streaming.deliveries import (
    batch_totals_stream,
    ingest_late_stream,
    ingested_rows,
    monthly_sales_stream,
    running_totals,
)
from clickstar.streaming.reminders import REMINDER_SCHEMA, cart_reminders_stream
from clickstar.streaming.visits import visits, visits_stream


def shop_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean log of the main export."""
    return clean_rule(read_shop_events(spark, table_path(source_dir, "shop_events")))


def shop_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows of the main export, with event dates."""
    return sales_frame(shop_clean(spark, source_dir))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return TableStore(spark, new_run_dir(spark, name)).write(df, name)


# Cleaning and the star ------------------------------------------------------


def clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, shop_clean(spark, source_dir), "clean_events")


def clean_events_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_shop_events(spark, table_path(source_dir, "shop_events"))
    return _stored(spark, strict_rule(raw), "clean_events_strict")


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, star.dim_users(shop_clean(spark, source_dir)), "dim_users")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, star.dim_products(shop_clean(spark, source_dir)), "dim_products")


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, star.dim_category(shop_clean(spark, source_dir)), "dim_category")


def dim_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, star.dim_sessions(shop_clean(spark, source_dir)), "dim_sessions")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, star.dim_date(shop_clean(spark, source_dir)), "dim_date")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = shop_clean(spark, source_dir)
    resolved = star.resolve_sales(clean, star.dim_products(clean), star.dim_category(clean), star.dim_date(clean))
    return _stored(spark, star.fact_table(resolved), "fact_sales")


def fact_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, star.fact_events(shop_clean(spark, source_dir)), "fact_events")


def product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = shop_clean(spark, source_dir)
    return star.product_categories(clean, star.dim_products(clean), star.dim_category(clean))


# Questions ------------------------------------------------------------------


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.total_revenue(shop_sales(spark, source_dir))


def purchasing_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.purchasing_users(shop_sales(spark, source_dir))


def approx_purchasing_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.approx_purchasing_users(shop_sales(spark, source_dir))


def revenue_per_buyer(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_per_buyer(shop_sales(spark, source_dir))


def top_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.top_spenders(shop_sales(spark, source_dir))


def top_users_by_aov(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.top_users_by_aov(shop_sales(spark, source_dir))


def viewers_without_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.viewers_without_purchase(shop_clean(spark, source_dir))


def top_category_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = shop_clean(spark, source_dir)
    return products.top_category_by_revenue(sales_frame(clean), star.dim_category(clean))


def top_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.top_brands(shop_sales(spark, source_dir))


def top_products_by_avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = shop_clean(spark, source_dir)
    return products.top_products_by_avg_price(sales_frame(clean), clean.select(*star.PRODUCT_COLUMNS).distinct())


def top_products_by_unit_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.top_products_by_unit_revenue(shop_sales(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_revenue(shop_sales(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_sales(shop_sales(spark, source_dir))


def top_month_by_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.top_month_by_purchases(shop_sales(spark, source_dir))


def daily_avg_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = shop_clean(spark, source_dir)
    return trends.daily_avg_revenue(sales_frame(clean), clean)


def monthly_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_return_rate(shop_sales(spark, source_dir))


def monthly_purchase_vs_return(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_purchase_vs_return(shop_sales(spark, source_dir))


def purchase_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.purchase_heatmap(shop_sales(spark, source_dir))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.approx_daily_active_users(shop_clean(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.repeat_purchase_rate(shop_sales(spark, source_dir))


def repeat_rate_by_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.repeat_rate_by_join(shop_sales(spark, source_dir))


def customer_stickiness(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.customer_stickiness(shop_sales(spark, source_dir))


def avg_days_between_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.avg_days_between_purchases(shop_sales(spark, source_dir))


def first_last_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.first_last_purchase(shop_sales(spark, source_dir))


def conversion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.conversion_rate(shop_clean(spark, source_dir))


def return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.return_rate(shop_clean(spark, source_dir))


def funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.funnel(shop_clean(spark, source_dir))


def sessions_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.sessions_per_user(shop_clean(spark, source_dir))


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.abandoned_carts(shop_clean(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(shop_sales(spark, source_dir))


def session_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.session_conversion(shop_clean(spark, source_dir))


def session_funnel_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.session_funnel_by_month(shop_clean(spark, source_dir))


def category_return_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns.category_return_share(shop_sales(spark, source_dir))


def brand_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.brand_monthly_revenue(shop_sales(spark, source_dir))


def repeat_buyer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.repeat_buyer_cohorts(shop_sales(spark, source_dir))


def user_retention_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.user_retention_by_month(shop_clean(spark, source_dir))


def most_returned_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = shop_clean(spark, source_dir)
    return products.most_returned_categories(sales_frame(clean), star.dim_category(clean))


def purchased_then_returned(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns.purchased_then_returned(shop_sales(spark, source_dir))


def high_value_low_return(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns.high_value_low_return(shop_sales(spark, source_dir))


# Dashboard figures ----------------------------------------------------------


def kpi_total_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.sales_users(shop_sales(spark, source_dir))


def kpi_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.total_revenue(shop_sales(spark, source_dir))


def kpi_total_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.sales_counts(shop_sales(spark, source_dir)).select("total_purchases")


def kpi_total_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.sales_counts(shop_sales(spark, source_dir)).select("total_returns")


def kpi_conversion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.conversion_rate(shop_clean(spark, source_dir), "conversion_rate_percentage")


def kpi_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.return_rate(shop_clean(spark, source_dir), "return_rate_percentage")


def kpi_avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_per_buyer(shop_sales(spark, source_dir), 2, "avg_order_value")


def kpi_top_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.top_month_by_revenue(shop_sales(spark, source_dir))


def kpi_top_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.top_spenders(shop_sales(spark, source_dir), 5, "total_spent")


def kpi_most_returned_category(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = shop_clean(spark, source_dir)
    return products.most_returned_categories(sales_frame(clean), star.dim_category(clean), 1, "return_count")


def kpi_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = shop_clean(spark, source_dir)
    return dashboard.kpi_cards(clean, sales_frame(clean))


def dashboard_build(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "dashboard"))
    built = warehouse.build_warehouse(shop_clean(spark, source_dir), store)
    counts = dashboards.refresh_dashboard(built, store)
    publish(store, "dashboard")
    return counts


def dimensions_case_insensitive(spark: SparkSession, source_dir: str) -> DataFrame:
    return collation.dimensions_case_insensitive(shop_clean(spark, source_dir))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.product_price_history(shop_clean(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.products_bought_together(shop_clean(spark, source_dir))


def category_tree_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.category_tree_sales(shop_clean(spark, source_dir))


def returns_traced_to_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns.returns_traced_to_purchases(shop_clean(spark, source_dir))


def sales_lost_to_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_lost_to_nulls(shop_clean(spark, source_dir))


def ordered_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.ordered_funnel(shop_clean(spark, source_dir))


def category_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.category_credit(shop_clean(spark, source_dir))


def sales_below_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.sales_below_list_price(shop_clean(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return cubes.sales_cube(shop_sales(spark, source_dir))


def visitors_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling visitor figures from daily summaries, which are stored and published as "visitors" for other periods."""
    store = TableStore(spark, new_run_dir(spark, "visitors"))
    daily = store.write(visitors.daily_visitors(shop_clean(spark, source_dir)), "daily_visitors")
    publish(store, "visitors")
    return visitors.rolling_visitors(daily)


def next_product_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten offers for each user, published as "offers" with a test on the last months, `offers_test`."""
    clean = shop_clean(spark, source_dir)
    store = TableStore(spark, new_run_dir(spark, "offers"))
    made = store.write(offers.product_offers(clean), "offers")
    store.write(offers.foreseen_purchases(clean), "offers_test")
    publish(store, "offers")
    return made


# Whole builds and audits ----------------------------------------------------


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "warehouse"))
    warehouse.build_warehouse(shop_clean(spark, source_dir), store)
    publish(store, "warehouse")
    return warehouse.row_counts(store, Star.TABLES)


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the warehouse with a profile of its columns; `plans.catalog.open_warehouse` gives SQL access."""
    store = TableStore(spark, new_run_dir(spark, "warehouse"))
    warehouse.build_warehouse(shop_clean(spark, source_dir), store)
    profile = write_catalog(store)
    publish(store, "warehouse")
    return profile


def repaired_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill in what sales lack, and publish a warehouse that keeps them as "repaired_warehouse"."""
    clean = shop_clean(spark, source_dir)
    store = TableStore(spark, new_run_dir(spark, "repaired"))
    repaired = store.write(repairs.repaired_sales(clean), "repaired_sales")
    warehouse.build_warehouse(repairs.repaired_log(clean, repaired), store)
    publish(store, "repaired_warehouse")
    return repaired.select(
        *("event_time", "event_type", "product_id", "user_id", "user_session", "brand", "category_code", "price", "in_fact")
    )


def star_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = materialize(shop_clean(spark, source_dir), "roundtrip-clean")
    return warehouse.star_roundtrip(star.build_star(clean), TableStore(spark, new_run_dir(spark, "roundtrip")))


def built_star(spark: SparkSession, source_dir: str) -> Star:
    """The stored star of `source_dir`, built once per application and again when the log changes."""
    return warehouse.shared_star(
        spark,
        table_path(source_dir, "shop_events"),
        shop_clean(spark, source_dir),
        lambda: TableStore(spark, new_run_dir(spark, "star")),
    )


def warehouse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.run_audit(built_star(spark, source_dir), TableStore(spark, new_run_dir(spark, "audit")))


def dq_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_unique_keys(built_star(spark, source_dir))


def dq_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_foreign_keys(built_star(spark, source_dir))


def dq_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_null_counts(built_star(spark, source_dir).fact_sales)


def dq_orphan_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_orphan(built_star(spark, source_dir), "users")


def dq_orphan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_orphan(built_star(spark, source_dir), "products")


def dq_orphan_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_orphan(built_star(spark, source_dir), "categories")


def dq_orphan_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_orphan(built_star(spark, source_dir), "sessions")


def dq_orphan_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_orphan(built_star(spark, source_dir), "dates")


def dq_null_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_null_key_rows(built_star(spark, source_dir).fact_sales)


# CSV exports ----------------------------------------------------------------


def _parsed_csv(spark: SparkSession, source_dir: str, blank_as_null: bool, label: str) -> DataFrame:
    lines = read_csv_lines(spark, table_path(source_dir, "event_csv_lines"))
    rows, rejected = parse_csv_lines(lines, blank_as_null=blank_as_null)
    store = TableStore(spark, new_run_dir(spark, label))
    store.write(rejected, "rejected_lines")
    return store.write(rows, "raw_events")


def csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _parsed_csv(spark, source_dir, False, "csv-ingest")


def csv_ingest_blank_as_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return _parsed_csv(spark, source_dir, True, "csv-ingest-blank-as-null")


def csv_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_csv_lines(spark, table_path(source_dir, "event_csv_lines"))
    rows, rejected = parse_csv_lines(lines)
    store = TableStore(spark, new_run_dir(spark, "csv-warehouse"))
    store.write(rejected, "rejected_lines")
    raw = store.write(rows, "raw_events")
    warehouse.build_warehouse(clean_rule(raw), store)
    return warehouse.row_counts(store, ("raw_events", "rejected_lines", *Star.TABLES))


# Late deliveries ------------------------------------------------------------


def _lasting_dir(spark: SparkSession, source_dir: str, label: str) -> str:
    """A folder that later runs over the same main export find again."""
    version = input_version(spark, table_path(source_dir, "shop_events"))
    return f"{shared_dir(spark)}/clickstar/{label}-{version}"


def lasting_warehouse(spark: SparkSession, source_dir: str) -> IncrementalWarehouse:
    """The warehouse of the main export, with the batches loaded that no earlier run has loaded."""
    wh = IncrementalWarehouse(spark, _lasting_dir(spark, source_dir, "incremental"))
    wh.initialize(shop_clean(spark, source_dir))
    wh.load_late(read_late_events(spark, table_path(source_dir, "late_events")))
    return wh


def late_delivery_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the late batches have added to the log."""
    return lasting_warehouse(spark, source_dir).table("late_rows")


def warehouse_batch_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each late batch brought to the log, the dimensions and the fact."""
    return lasting_warehouse(spark, source_dir).table("batch_loads")


def late_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return restate_revenue(shop_clean(spark, source_dir), read_late_events(spark, table_path(source_dir, "late_events")))


def stream_event_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take up the deliveries that no earlier run has seen; returns what all runs have added."""
    run = _lasting_dir(spark, source_dir, "stream-ingest")
    stream = stream_table(spark, source_dir, "late_events", LATE_EVENT_SCHEMA)
    query = ingest_late_stream(stream, shop_clean(spark, source_dir), f"{run}/log", f"{run}/checkpoint")
    query.awaitTermination()
    return ingested_rows(spark, f"{run}/log").select(*LATE_COLUMNS)


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-monthly")
    stream = stream_table(spark, source_dir, "late_events", LATE_EVENT_SCHEMA)
    monthly_sales_stream(stream, f"{run}/result", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/result").orderBy("year", "month")


def stream_kpi_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-batches")
    stream = stream_table(spark, source_dir, "late_events", LATE_EVENT_SCHEMA)
    batch_totals_stream(stream, f"{run}/result", f"{run}/checkpoint").awaitTermination()
    return running_totals(spark.read.parquet(f"{run}/result"))


def visits_from_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take up the clicks that no earlier run has seen; returns the visits of all."""
    run = _lasting_dir(spark, source_dir, "visits")
    visits_stream(stream_table(spark, source_dir, "shop_events", RAW_EVENT_SCHEMA), f"{run}/visits", f"{run}/checkpoint").awaitTermination()
    return visits(spark, f"{run}/visits")


def cart_reminders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carts left without a purchase within a day, from the clicks of all runs so far."""
    run = _lasting_dir(spark, source_dir, "reminders")
    stream = stream_table(spark, source_dir, "shop_events", RAW_EVENT_SCHEMA)
    cart_reminders_stream(stream, f"{run}/reminders", f"{run}/checkpoint").awaitTermination()
    found = spark.read.schema(REMINDER_SCHEMA).parquet(f"{run}/reminders")
    return found.withColumn("carted_at", found["carted_at"].cast("timestamp_ntz"))
