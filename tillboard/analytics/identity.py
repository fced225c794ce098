"""Entity resolution for equivalent SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.operators.components import connected_components
from tillboard.operators.joins import any_null, salted_join, hint_shuffle_join
from tillboard.operators.orders import with_item_code_and_price, with_skus
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import SKU


def item_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group SKUs linked by code changes or substitutions so that their sales can be combined.

    Each allocation links a SKU to its order line's item code. Each group is a connected component
    of the resulting graph, identified by its smallest SKU.
    """
    warehouse = Warehouse.open(spark, source)
    item_skus_df = materialize(
        with_skus(
            with_item_code_and_price(warehouse.details),
            hint_shuffle_join(warehouse.allocations).distinct(),
        )
        .filter(~any_null(["item_code", SKU]))
        .select("item_code", SKU)
        .distinct()
    )
    # Represent each item code by its smallest SKU. Most codes have only one SKU and add no edge.
    anchors_df = item_skus_df.groupBy("item_code").agg(F.min(SKU).alias("anchor"))
    edges_df = materialize(
        salted_join(item_skus_df, anchors_df, ["item_code"]).select(SKU, "anchor")
    )
    members_df = (
        edges_df.groupBy(SKU)
        .agg(F.count_if(F.col(SKU) == F.col("anchor")).alias("item_codes"))
        .join(connected_components(edges_df).toDF(SKU, "component"), SKU, "left")
        .withColumn("component", F.coalesce("component", SKU))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min(SKU).alias("group_sku"),
        F.count("*").alias("group_skus"),
        F.sum("item_codes").alias("group_item_codes"),
    )
    return salted_join(members_df, groups_df, ["component"]).drop(
        "component", "item_codes"
    )
