"""Exact frequent itemset mining for baskets of any size.

Itemsets grow one item at a time. A *group* contains the frequent itemsets of one basket that differ
only in their last item; each pair in a group forms a candidate that is one item longer.

Only groups of bounded size enumerate their candidates in a single task. Larger groups use prefix
filtering (Chaudhuri, Ganti and Kaushik, 2006): each item is excluded from pair generation in its
``min_baskets`` - 1 largest groups. A frequent pair is still generated in the smallest group that
contains it, and is then looked up in the skipped groups. Very large baskets, which would otherwise
dominate the number of pairs, are therefore fully counted without enumerating their pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillboard.operators.joins import null_safe_join, null_safe_anti_join
from tillboard.operators.ordered import top_n_per_group
from tillboard.session import materialize, get_shuffle_partitions

SMALL_GROUP_THRESHOLD = 100


def find_frequent_itemsets(
    entries: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    min_baskets: int,
    max_size: int,
    small_group: int = SMALL_GROUP_THRESHOLD,
) -> dict[int, DataFrame]:
    """Find itemsets in at least ``min_baskets`` baskets, keyed by size from 2 to ``max_size``.

    ``entries`` must have one row per basket and item, with no nulls. It is read several times, so
    it should be materialised. Each result has the items in ascending order as ``<item_col>_1``,
    ``<item_col>_2`` and so on, and the support count as ``baskets``. ``small_group`` is the size
    threshold for switching between two exact algorithms and does not affect the result.
    """
    entries = entries.select(*basket_keys, F.col(item_col).alias("last"))
    itemsets = {}
    for size in range(2, max_size + 1):
        item_cols = [f"{item_col}_{position}" for position in range(1, size + 1)]
        pairs = _generate_candidate_pairs(
            entries, basket_keys, item_cols[:-2], min_baskets, small_group
        )
        occurrences = pairs.withColumnsRenamed(
            {"last": item_cols[-2], "partner": item_cols[-1]}
        )
        support_counts = occurrences.groupBy(item_cols).agg(
            F.count("*").alias("baskets")
        )
        itemsets[size] = support_counts.filter(F.col("baskets") >= min_baskets)
        if size < max_size:
            itemsets[size] = materialize(itemsets[size])
            frequent = null_safe_join(
                occurrences, itemsets[size], item_cols, "left_semi"
            )
            entries = materialize(frequent.withColumnRenamed(item_cols[-1], "last"))
    return itemsets


def _generate_candidate_pairs(
    entries: DataFrame,
    basket_keys: Sequence[str],
    prefix_cols: Sequence[str],
    min_baskets: int,
    small_group: int,
) -> DataFrame:
    """Generate every occurrence of each potentially frequent pair, with ``last`` < ``partner``."""
    group_keys = [*basket_keys, *prefix_cols]
    group_sizes = entries.groupBy(group_keys).agg(F.count("*").alias("group_size"))
    large_groups = materialize(group_sizes.filter(F.col("group_size") > small_group))
    if large_groups.isEmpty():
        return _explode_pairs(entries, group_keys)

    small_pairs = _explode_pairs(
        null_safe_anti_join(entries, large_groups.select(group_keys)), group_keys
    )
    large_entries = materialize(null_safe_join(entries, large_groups, group_keys))
    item_keys = [*prefix_cols, "last"]
    order_by = [F.desc("group_size"), *basket_keys]
    excluded = materialize(
        top_n_per_group(large_entries, item_keys, order_by, min_baskets - 1, "nth")
    )
    included = large_entries.join(excluded, [*group_keys, "last"], "left_anti")
    pairs = small_pairs.unionByName(
        _generate_tiled_pairs(included, group_keys, small_group)
    )
    return pairs.unionByName(
        _lookup_known_pairs(pairs, excluded, large_entries, basket_keys, prefix_cols)
    )


def _explode_pairs(entries: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    members = entries.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list("last")).alias("members")
    )
    exploded = members.select("*", F.posexplode("members").alias("place", "last"))
    later_members = F.slice("members", F.col("place") + 2, F.size("members"))
    return exploded.select(
        *group_keys, "last", F.explode(later_members).alias("partner")
    )


def _lookup_known_pairs(
    pairs: DataFrame,
    excluded: DataFrame,
    large_entries: DataFrame,
    basket_keys: Sequence[str],
    prefix_cols: Sequence[str],
) -> DataFrame:
    """Look up candidate pairs in the few groups where prefix filtering excluded either item."""
    item_keys = [*prefix_cols, "last"]
    symmetric = F.stack(F.lit(2), "last", "partner", "partner", "last").alias(
        "last", "partner"
    )
    candidates = (
        pairs.select(*prefix_cols, "last", "partner")
        .distinct()
        .select(*prefix_cols, symmetric)
    )
    members = large_entries.select(
        *basket_keys, *prefix_cols, F.col("last").alias("partner")
    )
    matches = candidates.join(excluded, item_keys).join(
        members, members.columns, "left_semi"
    )
    sorted_pair = {
        "last": F.least("last", "partner"),
        "partner": F.greatest("last", "partner"),
    }
    return matches.withColumns(sorted_pair).select(pairs.columns).distinct()


def _generate_tiled_pairs(
    entries: DataFrame, group_keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Pair the remaining items of large groups, salting the self-join by tile to spread load."""
    num_tiles = F.ceil(F.col("group_size") / tile_size)
    left = entries.select(
        *group_keys, "last", F.pmod(F.xxhash64("last"), num_tiles).alias("tile")
    )
    right = entries.select(
        *group_keys,
        F.col("last").alias("partner"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
    )
    # The join's output is far larger than its input, so its partitions must not be coalesced.
    repartitioned = left.repartition(
        get_shuffle_partitions(entries.sparkSession), *group_keys, "tile"
    )
    pairs = repartitioned.join(right, [*group_keys, "tile"]).filter(
        F.col("last") < F.col("partner")
    )
    return pairs.drop("tile")
