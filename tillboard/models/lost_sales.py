"""Estimate lost sales and demand substitution for sold-out SKUs.

No stock ledger is required: a SKU with total stock of 0 or less is assumed to have sold out at some
point after its last booking. Time is measured in store-wide units sold, so high-volume days carry
more weight. If a ledger is available, ``stockout_losses`` uses the actual out-of-stock days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillboard.functions.measures import line_value, safe_divide, to_money, total
from tillboard.operators.items import resolve_item_attributes
from tillboard.operators.joins import null_safe_join, salted_join
from tillboard.operators.stock import compute_total_stock
from tillboard.plans import facts
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import SKU, STYLE

COLOUR = "display_color_code"
SIZE = "display_size_code"

# Grouping keys for substitute SKUs: the same style and colour, or the same style in any colour.
SKU_GROUP_KEYS = {"colour": [STYLE, COLOUR], "style": [STYLE]}


def lost_sales_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate unmet, substituted and lost demand since ``last_sold`` for each sold-out SKU.

    ``unmet_units`` extrapolates the SKU's historical sales rate, scaled down if the rest of its
    style has slowed or stopped. Sales of the style's in-stock SKUs above their own historical rate
    count as substitution: first to other sizes of the same colour, then to other colours. The
    remainder is ``lost_units``, valued at the SKU's mean price in ``lost_amount``.
    """
    with facts.partitioned_by_order(Warehouse.open(spark, source)) as warehouse:
        daily_sales = materialize(_aggregate_daily_sku_sales(warehouse))
    sold_out = (
        daily_sales.filter(~F.col("in_stock"))
        .groupBy(SKU, STYLE, COLOUR, SIZE, "mean_price")
        .agg(
            F.max("business_date").alias("business_date"),
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
        )
    )
    for level, group_keys in SKU_GROUP_KEYS.items():
        group_sales = _aggregate_sales_since(daily_sales, level, group_keys)
        sold_out = null_safe_join(sold_out, group_sales, [*group_keys, "business_date"])
    estimates = sold_out = materialize(
        sold_out.withColumn("unmet_units", _estimate_lost_units())
    )

    # Allocate each group's excess sales across its sold-out SKUs in proportion to unmet demand.
    recapture_rates = {}
    for level, group_keys in SKU_GROUP_KEYS.items():
        group_unmet = sold_out.groupBy(group_keys).agg(
            F.sum("unmet_units").alias(f"{level}_unmet")
        )
        estimates = null_safe_join(estimates, group_unmet, group_keys)
        excess_units = F.col(f"{level}_sold") - F.col(f"{level}_expected")
        share = F.greatest(
            safe_divide(excess_units, F.col(f"{level}_unmet")), F.lit(0.0)
        )
        recapture_rates[level] = F.least(share, F.lit(1.0))

    unmet_units = F.col("unmet_units")
    overall_rate = F.greatest(*recapture_rates.values())
    return estimates.select(
        SKU,
        STYLE,
        COLOUR,
        SIZE,
        F.col("business_date").alias("last_sold"),
        unmet_units,
        (unmet_units * recapture_rates["colour"]).alias("moved_to_sizes"),
        (unmet_units * (overall_rate - recapture_rates["colour"])).alias(
            "moved_to_colours"
        ),
        (unmet_units * (1 - overall_rate)).alias("lost_units"),
        to_money(unmet_units * (1 - overall_rate) * F.col("mean_price")).alias(
            "lost_amount"
        ),
    )


def _aggregate_daily_sku_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate daily orders and units per SKU, with item attributes and store running totals."""
    daily_sales = materialize(
        facts.get_demand_entries(warehouse)
        .groupBy(F.col(SKU).alias("booked_as"), "business_date")
        .agg(F.count("*").alias("orders"), F.sum("units").alias("units"))
    )
    global_window = Window.partitionBy()
    running_units = F.sum("units").over(global_window.orderBy("business_date"))
    running_totals = (
        daily_sales.groupBy("business_date")
        .agg(F.sum("units").alias("units"))
        .select(
            "business_date",
            (running_units - F.col("units")).alias("time_before"),
            running_units.alias("time_through"),
            (F.sum("units").over(global_window) - running_units).alias("time_after"),
        )
    )
    # Safe to broadcast: one row per business date.
    enriched_sales = daily_sales.join(F.broadcast(running_totals), "business_date")
    return salted_join(enriched_sales, _map_to_current_skus(warehouse), ["booked_as"])


def _map_to_current_skus(warehouse: Warehouse) -> DataFrame:
    """Map each ``booked_as`` code to the SKU under which its item was most recently sold.

    A superseded SKU code stops selling and has no stock, but must not count as lost sales.
    """
    is_paid = F.col("price") > 0
    sums = {
        "paid_lines": F.when(is_paid, F.col("copies")),
        "paid_sum": F.when(is_paid, line_value()),
    }
    lines = facts.get_allocated_lines(warehouse).withColumns(sums)
    skus = materialize(
        resolve_item_attributes(
            lines, SKU, [STYLE, COLOUR, SIZE, "item_code"], list(sums)
        )
        .withColumn("mean_price", safe_divide(F.col("paid_sum"), F.col("paid_lines")))
        .withColumn("item", F.coalesce("item_code", SKU))
    )
    recency_key = F.struct(
        "last_business_date", "lines", SKU, STYLE, COLOUR, SIZE, "mean_price"
    )
    items = (
        skus.groupBy("item")
        .agg(F.max(recency_key).alias("newest"))
        .select("item", "newest.*")
        .join(compute_total_stock(facts.get_stock_positions(warehouse)), SKU)
        .withColumn("in_stock", F.col("total_stock") > 0)
        .drop("last_business_date", "lines", "total_stock")
    )
    return salted_join(
        skus.select(F.col(SKU).alias("booked_as"), "item"), items, ["item"]
    )


def _aggregate_sales_since(
    sales: DataFrame, level: str, group_keys: Sequence[str]
) -> DataFrame:
    """Compute actual and expected sales of in-stock SKUs after each date, per substitution group.

    ``<level>_horizon`` is the ratio of the time after that date to the group's time up to it.
    """
    window = Window.partitionBy(*group_keys)
    running_units = F.sum("units").over(window.orderBy("business_date"))
    horizon = F.col("time_after") / (
        F.col("time_through") - F.min("time_before").over(window)
    )
    return (
        sales.groupBy(
            *group_keys, "business_date", "time_before", "time_through", "time_after"
        )
        .agg(total(F.when(F.col("in_stock"), F.col("units"))).alias("units"))
        .select(
            *group_keys,
            "business_date",
            horizon.alias(f"{level}_horizon"),
            (running_units * horizon).alias(f"{level}_expected"),
            (F.sum("units").over(window) - running_units).alias(f"{level}_sold"),
        )
    )


def _estimate_lost_units() -> Column:
    """Estimate a sold-out SKU's unmet demand in units.

    The last order ends the observation period, so it is excluded from the sales rate. A slow-moving
    SKU may have had no orders by chance and sold out only recently. With m orders expected since
    the last sale and a uniform prior on the stockout time, m / (1 - exp(-m)) - 1 were missed.
    This tends to m / 2 for small m and to m - 1 for large m.
    """
    trend_factor = F.least(
        safe_divide(F.col("style_sold"), F.col("style_expected")), F.lit(1.0)
    )
    expected = (F.col("orders") - 1) * F.col("style_horizon") * trend_factor
    missed_orders = F.greatest(
        safe_divide(expected, -F.expm1(-expected)) - 1, F.lit(0.0)
    )
    return missed_orders * F.col("units") / F.col("orders")
