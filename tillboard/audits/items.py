"""Audits for inconsistent item names and price outliers that split or distort report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.measures import most_frequent, line_count
from tillboard.functions.text import normalize_name
from tillboard.operators.joins import CATALOG_SALTS, salted_join
from tillboard.operators.orders import with_lines
from tillboard.operators.quantiles import MEDIAN, exact_quantiles
from tillboard.plans import facts
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import LINE_KEY, LINE_PRICE, SKU, STYLE


def item_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """List the name variants of SKUs sold under multiple names. Each gets its own report row.

    ``spelling_only`` is true if a name matches the SKU's most frequent name after normalizing
    character width, case and whitespace.
    """
    name_counts = materialize(
        facts.get_allocated_lines(Warehouse.open(spark, source))
        .filter(F.col("item_name").isNotNull())
        .groupBy(SKU, "item_name")
        .agg(line_count().alias("lines"))
    )
    canonical_names = (
        name_counts.groupBy(SKU)
        .agg(
            F.count("*").alias("names"),
            most_frequent("item_name", "lines").alias("main_name"),
        )
        .filter(F.col("names") > 1)
        .drop("names")
    )
    return salted_join(name_counts, canonical_names, [SKU]).withColumn(
        "spelling_only", normalize_name("item_name") == normalize_name("main_name")
    )


def price_outlier_lines(
    spark: SparkSession, source: Source, factor: int = 5
) -> DataFrame:
    """Find sold lines priced more than ``factor`` times above or below the style's exact median."""
    warehouse = Warehouse.open(spark, source)
    lines = facts.get_paid_lines(warehouse)
    medians = exact_quantiles(lines, [STYLE], "price", {"median_price": MEDIAN})
    details = salted_join(
        warehouse.details,
        medians.drop("copies"),
        [STYLE],
        spread_by=LINE_KEY,
        salts=CATALOG_SALTS,
    )
    # Filter first so that only the few outliers are joined to the order headers.
    price = F.col(LINE_PRICE)
    median = F.col("median_price")
    outliers = details.filter(
        (price > 0) & ((price > median * factor) | (price * factor < median))
    )
    return with_lines(facts.get_placed_orders(warehouse), outliers).select(
        *LINE_KEY, "business_date", STYLE, "price", "median_price"
    )
