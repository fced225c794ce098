"""Market basket analysis. A basket is the set of distinct styles on an order's sold lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.operators.itemsets import find_frequent_itemsets
from tillboard.operators.joins import (
    CATALOG_SALTS,
    salted_join,
    union_by_name,
    count_copies,
)
from tillboard.plans import facts
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import ORDER_KEY


def basket_pairs(
    spark: SparkSession, source: Source, min_baskets: int = 5
) -> DataFrame:
    """Return style pairs that co-occur in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of observed co-occurrences to those expected for independent purchases.
    """
    basket_styles_df = materialize(
        facts.get_basket_styles(Warehouse.open(spark, source)).drop("business_date")
    )
    pairs_df = find_frequent_itemsets(
        basket_styles_df, ORDER_KEY, "style", min_baskets, max_size=2
    )[2]
    style_counts_df = count_copies(basket_styles_df, "style")
    for side in (1, 2):
        side_counts_df = style_counts_df.toDF(f"style_{side}", f"baskets_{side}")
        pairs_df = salted_join(
            pairs_df,
            side_counts_df,
            [f"style_{side}"],
            spread_by=["style_1", "style_2"],
            salts=CATALOG_SALTS,
        )
    total_baskets = basket_styles_df.agg(
        F.count_distinct(*ORDER_KEY).cast("double")
    ).scalar()
    support_product = F.col("baskets_1").cast("double") * F.col("baskets_2")
    return pairs_df.withColumn(
        "lift", F.col("baskets") * total_baskets / support_product
    )


def frequent_style_sets(
    spark: SparkSession, source: Source, min_baskets: int = 10
) -> DataFrame:
    """Return itemsets of three or four styles that occur in at least ``min_baskets`` baskets."""
    basket_styles_df = materialize(
        facts.get_basket_styles(Warehouse.open(spark, source)).drop("business_date")
    )
    itemsets = find_frequent_itemsets(
        basket_styles_df, ORDER_KEY, "style", min_baskets, max_size=4
    )
    return union_by_name([itemsets[4], itemsets[3]])
