"""Tests comparing generic operators with brute-force results on groups that span partitions."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, create_df, get_physical_plan, collect_tuples
from tillboard.operators import joins
from tillboard.operators.components import connected_components
from tillboard.operators.itemsets import find_frequent_itemsets
from tillboard.operators.ordered import (
    SLICE_COLUMN,
    range_partition,
    top_n_per_group,
    with_adjacent_row,
    with_running_sums,
)
from tillboard.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    percentile_fractions,
)


@pytest.fixture(scope="module")
def rows():
    """Return skewed (key, place, value, copies) rows; "hot" and null keys each cover over a third."""
    rng = random.Random(0)
    keys = ["hot"] * 8 + [None] * 8 + ["", "a", "z"]
    generated_rows = [
        (
            rng.choice(keys),
            position,
            rng.randrange(-2000, 2000),
            rng.choice([1, 1, 2, 40]),
        )
        for position in range(3000)
    ]
    return rng.sample(generated_rows, len(generated_rows)) + [("single", 0, 7, 1)]


@pytest.fixture(scope="module")
def table(cluster, rows):
    return create_df(
        cluster, rows, key="string", place="int", value="bigint", copies="bigint"
    )


@pytest.fixture(scope="module")
def groups(rows):
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        rows_by_key[row[0]].append(row)
    return rows_by_key


@pytest.fixture(scope="module")
def sliced(table):
    return range_partition(table, "key", "place")


def test_range_partition_splits_hot_key_across_partitions(sliced):
    assert sliced.filter("key = 'hot'").select(SLICE_COLUMN).distinct().count() > 1


def test_running_sums_and_totals(sliced, groups):
    result = with_running_sums(sliced, ["key"], so_far="value")
    assert row_multiset(
        result.select("key", "place", "so_far", "so_far_total")
    ) == row_multiset(
        (key, row[1], running_sum, sum(row[2] for row in group))
        for key, group in groups.items()
        for row, running_sum in zip(group, accumulate(row[2] for row in group))
    )


@pytest.mark.parametrize("following", [False, True])
def test_adjacent_row_skips_empty_partitions(sliced, groups, following):
    filtered_df = sliced.filter(~F.col("place").between(50, 2949))
    result = with_adjacent_row(
        filtered_df, ["place"], "other", ["key"], following=following
    )
    expected = []
    for key, group in groups.items():
        positions = sorted(
            (row[1] for row in group if not 50 <= row[1] <= 2949), reverse=following
        )
        expected += [
            (key, position, adjacent)
            for position, adjacent in zip(positions, [None, *positions])
        ]
    assert row_multiset(
        result.select("key", "place", F.col("other.place").alias("other"))
    ) == row_multiset(expected)


def test_top_n_applies_partial_limit_before_shuffle(table, groups):
    result = top_n_per_group(table, ["key"], ["place"], 3, "rank")
    assert "row_number(), 3, Partial" in get_physical_plan(result)
    assert row_multiset(result.drop("rank")) == row_multiset(
        row for group in groups.values() for row in group[:3]
    )


def ascending_values(group):
    return sorted(value for _, _, value, copies in group for _ in range(copies))


def test_exact_quantiles(table, groups):
    fractions = percentile_fractions(1, 50, 90, 100)
    expected = []
    for key, group in groups.items():
        values = ascending_values(group)
        ranks = (math.ceil(fraction * len(values)) for fraction in fractions.values())
        expected.append((key, len(values), *(values[rank - 1] for rank in ranks)))
    assert row_multiset(
        exact_quantiles(table, ["key"], "value", fractions)
    ) == row_multiset(expected)


def test_approximate_quantiles_stay_within_error_bound(table, groups):
    fractions = percentile_fractions(*range(5, 100, 10))
    accuracy = 25
    result = collect_tuples(
        approximate_quantiles(table, ["key"], "value", fractions, accuracy, shards=5)
    )
    assert len(result) == len(groups)
    for key, count, *estimates in result:
        values = ascending_values(groups[key])
        assert count == len(values) and set(estimates) <= set(values)
        for fraction, estimate in zip(fractions.values(), estimates):
            max_rank = bisect_right(values, estimate) + count / accuracy
            assert bisect_left(values, estimate) < fraction * count <= max_rank


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(table, how):
    lookup_df = table.filter("key IS DISTINCT FROM 'a'").groupBy("key").count()
    salted_df = joins.salted_join(
        table, lookup_df, ["key"], how, spread_by=["place"], salts=8
    )
    assert row_multiset(salted_df) == row_multiset(table.join(lookup_df, "key", how))
    partitions_df = salted_df.select("key", "count", F.spark_partition_id())
    partitions_per_key = Counter(key for key, _, _ in row_multiset(partitions_df))
    assert partitions_per_key["hot"] > 1 and partitions_per_key[None] != 1


def test_unsalted_join_allows_aqe_skew_handling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(100_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(1000))
    )
    joined_df = joins.salted_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_null_safe_semi_and_anti_joins_match_null_keys(cluster, table, rows):
    keys_df = create_df(cluster, [(None,), ("a",), ("a",)], key="string")
    matched = row_multiset(joins.null_safe_semi_join(table, keys_df))
    unmatched = row_multiset(joins.null_safe_anti_join(table, keys_df))
    assert {row[0] for row in matched} == {None, "a"}
    assert matched + unmatched == row_multiset(rows)


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_semi_join_returns_exact_matches_with_or_without_broadcast(request, session):
    session = request.getfixturevalue(session)
    keys_df = session.range(2000).select(
        (F.col("id") % 1000).cast("decimal(20,0)").alias("id")
    )
    assert row_multiset(
        joins.semi_join(session.range(10_000), keys_df)
    ) == row_multiset(session.range(1000))


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = [f"c{i}" for i in range(300)]
    star = ["hub", *(f"s{i}" for i in range(500))]
    cycle = ["x", "y", ""]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "hub") for leaf in star),
        *zip(cycle * 2, [*cycle[1:], *cycle]),
        ("alone", "alone"),
        ("x", None),
    ]
    components = connected_components(create_df(spark, edges, a="string", b="string"))
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(components):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle])
    )
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


def create_baskets_df(spark, baskets):
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, basket_items, basket="int", item="int")


@pytest.mark.parametrize("small_group", [4, 100])
def test_frequent_itemsets_are_independent_of_group_size_threshold(spark, small_group):
    rng = random.Random(0)
    sizes = [1, 2, 3, 4, 4] * 40 + [6, 7, 9, 12]
    weights = [1 / (rank + 1) for rank in range(16)]
    baskets = [sorted(set(rng.choices(range(16), weights, k=size))) for size in sizes]
    baskets += [range(16), range(0, 16, 2)]
    itemsets_by_size = find_frequent_itemsets(
        create_baskets_df(spark, baskets), ["basket"], "item", 3, 4, small_group
    )
    for size in (2, 3, 4):
        support_counts = Counter(
            items for basket in baskets for items in combinations(basket, size)
        )
        assert row_multiset(itemsets_by_size[size]) == row_multiset(
            (*items, n) for items, n in support_counts.items() if n >= 3
        )


def test_frequent_itemsets_count_large_baskets_without_pair_explosion(spark):
    # Each huge basket has over 10^9 pairs, and each of its items is also in a large (five-item) basket.
    huge_basket = range(50_000)
    five_item_baskets = [range(start, start + 5) for start in range(0, 50_000, 5)]
    baskets_df = create_baskets_df(
        spark, [huge_basket, huge_basket, *five_item_baskets, [1, 2], [7, 49_999]]
    )
    pairs = find_frequent_itemsets(baskets_df, ["basket"], "item", 3, 2, small_group=4)[
        2
    ]
    expected = {
        pair: 3 for basket in five_item_baskets for pair in combinations(basket, 2)
    }
    expected |= {(1, 2): 4, (7, 49_999): 3}
    assert row_multiset(pairs) == row_multiset(
        (*pair, support) for pair, support in expected.items()
    )
