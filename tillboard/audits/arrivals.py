"""Audits of how late-arriving data affects the report, limited to what the change log records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillboard.functions.calendar import (
    first_run_time,
    hour_start,
    hours_interval,
    seconds_between,
    timestamp_literal,
    window_date,
    is_in_window,
)
from tillboard.functions.codes import is_active
from tillboard.functions.measures import to_money, total
from tillboard.operators.changes import (
    HEADER_VALUES,
    INSERT,
    is_delete,
    get_latest_changes,
)
from tillboard.operators.joins import salted_join, union_by_name, count_copies
from tillboard.operators.orders import with_order_totals
from tillboard.operators.quantiles import exact_quantiles, percentile_fractions
from tillboard.plans import facts
from tillboard.rules import utc_now
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import ORDER_KEY, ORDER_TIME


def late_order_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders first loaded into the warehouse after the last run of their reporting window.

    An order's window is determined by its first insert. ``amount`` is the unreported sales amount.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    active_window_date = F.when(is_active(rules), window_date(F.col(ORDER_TIME), rules))
    insert_id = F.when(F.col("change_type") == INSERT, F.col("change_id"))
    late_orders = materialize(
        warehouse.changes.groupBy(ORDER_KEY)
        .agg(
            F.min_by(active_window_date, insert_id).alias("window_date"),
            F.min("loaded_datetime").alias("first_loaded"),
        )
        .filter(
            F.col("first_loaded") >= first_run_time(F.date_add("window_date", 1), rules)
        )
    )
    return with_order_totals(
        late_orders, facts.filter_warehouse_by_orders(warehouse, late_orders).details
    ).select(*late_orders.columns, "lines", to_money("price_sum").alias("amount"))


def hourly_run_replay(
    spark: SparkSession,
    source: Source,
    first_run: datetime,
    runs: int = 72,
) -> DataFrame:
    """Reconstruct point-in-time order counts, line counts and amounts for a series of hourly runs.

    A past run time alone does not restore historical statuses, so they are replayed from the change
    log. Each order version is valid for a range of runs. Ranges are aggregated before being
    exploded into runs, which avoids joining the log to the runs or scanning it once per run.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    start = timestamp_literal(first_run)

    def ceil_to_run_index(timestamp: Column) -> Column:
        return F.greatest(
            F.lit(0), F.ceil(seconds_between(start, timestamp) / 3600).cast("bigint")
        )

    active_window_date = F.when(
        ~is_delete() & is_active(rules), window_date(F.col(ORDER_TIME), rules)
    )
    # Deduplicate to at most one row per order and run, regardless of the number of changes.
    changes_by_run = (
        warehouse.changes.withColumn(
            "known_from", ceil_to_run_index(F.col("loaded_datetime"))
        )
        .filter(F.col("known_from") < runs)
        .groupBy(*ORDER_KEY, "known_from")
        .agg(
            F.max("change_id").alias("change_id"),
            F.max_by(active_window_date, "change_id").alias("due_in"),
        )
    )
    arrival_window = Window.partitionBy(ORDER_KEY).orderBy("known_from")
    window_start_run = ceil_to_run_index(first_run_time(F.col("due_in"), rules))
    window_end_run = ceil_to_run_index(first_run_time(F.date_add("due_in", 1), rules))
    validity_ranges = (
        changes_by_run.withColumn("newest", F.max("change_id").over(arrival_window))
        .filter(F.col("change_id") == F.col("newest"))
        .withColumn(
            "known_until", F.lead("known_from", default=runs).over(arrival_window)
        )
        .filter(F.col("due_in").isNotNull())
        .select(
            *ORDER_KEY,
            F.greatest("known_from", window_start_run).alias("from_run"),
            F.least("known_until", window_end_run).alias("until_run"),
        )
        .filter(F.col("from_run") < F.col("until_run"))
    )
    run_totals = (
        with_order_totals(
            validity_ranges,
            facts.filter_warehouse_by_orders(warehouse, warehouse.changes).details,
        )
        .groupBy("feed", "from_run", "until_run")
        .agg(
            F.count("*").alias("orders"),
            F.sum("lines").alias("lines"),
            F.sum("price_sum").alias("price_sum"),
        )
        .withColumn("run", F.explode(F.sequence("from_run", F.col("until_run") - 1)))
    )
    run_grid = spark.range(runs, numPartitions=1).select(
        F.col("id").alias("run"), F.explode(F.lit(list(warehouse.feeds))).alias("feed")
    )
    return (
        union_by_name(
            [run_totals.filter(F.col("feed").isin(*warehouse.feeds)), run_grid]
        )
        .groupBy((start + hours_interval(F.col("run"))).alias("run_time"), "feed")
        .agg(
            total("orders").alias("orders"),
            total("lines").alias("lines"),
            to_money(F.sum("price_sum")).alias("amount"),
        )
    )


def header_log_reconcile(
    spark: SparkSession, source: Source, copied_at: datetime
) -> DataFrame:
    """Find orders whose header snapshot does not match the changes loaded as of ``copied_at``.

    ``issue`` is ``not_deleted`` if rows remain after a delete, ``missing`` if there is no row,
    ``stale`` if no row matches the latest change, and ``old_versions`` if only some rows match.
    """
    warehouse = Warehouse.open(spark, source)
    header_struct = F.struct(*HEADER_VALUES)
    loaded_changes = warehouse.changes.filter(
        F.col("loaded_datetime") <= timestamp_literal(copied_at)
    )
    latest_changes = get_latest_changes(loaded_changes).select(
        *ORDER_KEY, "change_id", "change_type", header_struct.alias("logged")
    )
    headers = facts.filter_warehouse_by_orders(warehouse, loaded_changes).headers
    issue = (
        F.when(is_delete(), F.when(F.col("header_rows") > 0, "not_deleted"))
        .when(F.col("header_rows") == 0, "missing")
        .when(F.col("current_rows") == 0, "stale")
        .when(F.col("current_rows") < F.col("header_rows"), "old_versions")
    )
    header_versions = count_copies(headers, *ORDER_KEY, header_struct.alias("stored"))
    matching_copies = F.when(F.col("stored") == F.col("logged"), F.col("copies"))
    row_counts = (
        salted_join(header_versions, latest_changes, ORDER_KEY)
        .groupBy(ORDER_KEY)
        .agg(
            total("copies").alias("header_rows"),
            total(matching_copies).alias("current_rows"),
        )
    )
    return (
        latest_changes.join(row_counts, ORDER_KEY, "left")
        .fillna(0, ["header_rows", "current_rows"])
        .select(
            *ORDER_KEY, "change_id", issue.alias("issue"), "header_rows", "current_rows"
        )
        .filter(F.col("issue").isNotNull())
    )


def replication_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute replication lag percentiles in seconds, per feed and load hour.

    Shows how far a run in that hour lagged the order system. Duplicate deliveries count once.
    """
    changed_at = F.col("changed_datetime")
    loaded_at = F.col("loaded_datetime")
    lags = Warehouse.open(spark, source).changes.select(
        "change_id",
        "feed",
        hour_start(loaded_at).alias("loaded_hour"),
        F.floor(seconds_between(changed_at, loaded_at)).cast("bigint").alias("seconds"),
        F.lit(1).alias("copies"),
    )
    hourly_percentiles = exact_quantiles(
        lags.distinct(),
        ["feed", "loaded_hour"],
        "seconds",
        percentile_fractions(50, 99, 100),
    )
    return hourly_percentiles.withColumnRenamed("copies", "changes")


def feed_freshness(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Check whether each feed and region has delivered orders for the run's reporting window.

    ``days_behind`` is the number of windows since the latest order of any status as of the run
    time. ``window_orders`` is the number of distinct active orders in the run's window.
    """
    run_time = run_time or utc_now()
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    order_time = F.col(ORDER_TIME)
    window = rules.window_for(run_time)
    last_order_time = F.max(
        F.when(order_time <= timestamp_literal(run_time), order_time)
    )
    last_window_date = (last_order_time - hours_interval(rules.window_start_hour)).cast(
        "date"
    )
    days_behind = F.datediff(F.lit(window.date), last_window_date)
    reported_order_no = F.when(
        is_active(rules) & is_in_window(order_time, window), F.col("order_no")
    )
    return warehouse.headers.groupBy(
        "feed", F.upper("region_code").alias("region_code")
    ).agg(
        F.lit(window.date).alias("window_date"),
        last_order_time.alias("last_order_time"),
        F.when(days_behind < 0, 0).otherwise(days_behind).alias("days_behind"),
        F.count_distinct(reported_order_no).alias("window_orders"),
    )
