"""Order audits: reporting calendar, unreported orders, cross-feed collisions and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions import calendar
from tillboard.functions.codes import is_active
from tillboard.functions.measures import zero_if_null, to_money
from tillboard.operators.bookings import sum_booked_units
from tillboard.operators.ordered import top_n_per_group
from tillboard.operators.orders import with_order_totals
from tillboard.plans import facts
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import ORDER_KEY, ORDER_TIME


def order_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return each header row's Japan time, business date, reporting window and first run time."""
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    order_time = F.col(ORDER_TIME)
    return warehouse.headers.select(
        *ORDER_KEY,
        order_time,
        calendar.format_timestamp(calendar.to_local_time(order_time, rules)).alias(
            "japan_time"
        ),
        calendar.business_date(order_time, rules).alias("business_date"),
        calendar.window_date(order_time, rules).alias("window_date"),
    ).withColumn("first_run_time", calendar.first_run_time(F.col("window_date"), rules))


def never_reported_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find active orders outside every reporting window, with their unreported sales.

    ``reason`` is ``no_time`` if the order time is null, or ``gap`` if it falls between two windows.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    order_time = F.col(ORDER_TIME)
    unreported = materialize(
        warehouse.headers.filter(is_active(rules) & F.col("order_no").isNotNull())
        .groupBy(ORDER_KEY)
        .agg(
            F.min(order_time).alias(ORDER_TIME),
            F.count(calendar.window_date(order_time, rules)).alias("shown"),
        )
        .filter(F.col("shown") == 0)
    )
    return with_order_totals(
        unreported, facts.filter_warehouse_by_orders(warehouse, unreported).details
    ).select(
        *ORDER_KEY,
        order_time,
        F.when(order_time.isNull(), "no_time").otherwise("gap").alias("reason"),
        "lines",
        to_money("price_sum").alias("amount"),
    )


def cross_feed_order_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Find order numbers that appear in multiple feeds.

    Bookings have no feed column, so they are counted in each feed. ``same_window`` is true if a
    single report counts the ``booked_units`` more than once.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    row_counts = {
        f"rows_{feed}": F.count_if(F.col("feed") == feed) for feed in warehouse.feeds
    }
    in_multiple_feeds = sum((F.col(name) > 0).cast("int") for name in row_counts) > 1
    active_window_date = F.when(
        is_active(rules), calendar.window_date(F.col(ORDER_TIME), rules)
    )
    collisions = materialize(
        warehouse.headers.filter(F.col("order_no").isNotNull())
        .groupBy("order_no", active_window_date.alias("shown_in"))
        .agg(*(count.alias(name) for name, count in row_counts.items()))
        .groupBy("order_no")
        .agg(
            *(F.sum(name).alias(name) for name in row_counts),
            F.bool_or(in_multiple_feeds & F.col("shown_in").isNotNull()).alias(
                "same_window"
            ),
        )
        .filter(in_multiple_feeds)
    )
    scoped_warehouse = facts.filter_warehouse_by_orders(warehouse, collisions)
    booked_units = sum_booked_units(
        scoped_warehouse.booking_headers,
        scoped_warehouse.booking_details,
        ["order_no"],
        rules,
    )
    return collisions.join(booked_units, "order_no", "left").select(
        *collisions.columns, zero_if_null("units").alias("booked_units")
    )


def order_audit_sample(
    spark: SparkSession, source: Source, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a random sample of active orders for manual review, stratified by feed and business day.

    Orders are ranked by a seeded hash of the order number. Sampling is uniform within each stratum
    and deterministic for a given seed, regardless of row order or partitioning.
    """
    strata_cols = ["feed", "business_date"]
    orders = facts.get_placed_orders(Warehouse.open(spark, source))
    population = (
        orders.filter(F.col("order_no").isNotNull())
        .select(*strata_cols, "order_no")
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), *strata_cols, "order_no")
    sample = top_n_per_group(
        population, strata_cols, [sample_hash, "order_no"], size, "sample_no"
    )
    strata_sizes = population.groupBy(strata_cols).agg(
        F.count("*").alias("stratum_orders")
    )
    return sample.join(strata_sizes, strata_cols).select(
        *strata_cols, "sample_no", "order_no", "stratum_orders"
    )
