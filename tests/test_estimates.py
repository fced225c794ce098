"""Tests that compare sketch estimates and samples with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest

from tests.support import row_multiset, select, collect_tuples, write_warehouse
from tillboard import Warehouse, analytics, audits, jobs


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, source):
    exact = select(
        source,
        """SELECT grain, date_trunc(grain, business_date)::DATE, g_department_code, count(*),
                  count(DISTINCT (feed, order_no)), count(DISTINCT l3_item_code)
           FROM sku_lines, (VALUES ('day'), ('week'), ('month')) AS grains(grain) GROUP BY ALL""",
    )
    estimates = collect_tuples(jobs.approx_distinct_rollup(spark, source))
    assert row_multiset(row[:4] for row in estimates) == row_multiset(
        row[:4] for row in exact
    )
    counts = {row[:4]: row[4:] for row in exact}
    for row in estimates:
        assert row[4:] == pytest.approx(counts[row[:4]], rel=0.05)


def test_price_quantiles_are_observed_prices_within_rank_error(spark, source):
    exact = select(
        source,
        """SELECT region_code, g_department_code, list(price ORDER BY price)
           FROM sold_lines WHERE price IS NOT NULL GROUP BY ALL""",
    )
    groups = {(region, department): prices for region, department, prices in exact}
    quantiles = collect_tuples(analytics.approx_price_quantiles(spark, source))
    assert row_multiset(row[:3] for row in quantiles) == row_multiset(
        (*key, len(groups[key])) for key in groups
    )
    for region, department, line_count, *estimates in quantiles:
        prices = groups[region, department]
        for percentile, estimate in zip((10, 50, 90, 99), estimates, strict=True):
            lower_rank = bisect_left(prices, estimate)
            upper_rank = bisect_right(prices, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank
                < percentile * line_count / 100
                <= upper_rank + line_count / 1000
            )


def assert_heavy_skus(spark, source):
    counts = Counter(
        sku for (sku,) in select(source, "SELECT l3_item_code FROM booking_detail")
    )
    del counts[None]
    expected_total = counts.total()
    result = collect_tuples(analytics.approx_heavy_skus(spark, source))
    heavy_hitters = {
        sku for sku, count in counts.items() if count * 1000 >= expected_total
    }
    assert heavy_hitters <= {sku for sku, _, _ in result}
    for sku, estimate, total_rows in result:
        assert total_rows == expected_total and counts[sku] * 2000 >= expected_total
        assert abs(estimate - counts[sku]) * 4000 <= expected_total


def test_finds_heavy_hitter_skus(spark, source):
    assert_heavy_skus(spark, source)


def test_finds_heavy_hitter_skus_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    skus = (
        [""] * 200
        + ["light"] * 99
        + ["hot"] * 60_000
        + [f"k{n}" for n in range(139_701)]
    )
    rows = [(1, sku, None, None, None) for sku in skus]
    assert_heavy_skus(spark, write_warehouse(tmp_path, {"booking_detail": rows}))


def test_audit_sample_draws_uniformly_from_every_stratum(spark, source):
    exact = select(
        source,
        """SELECT feed, business_date, list(DISTINCT order_no ORDER BY order_no)
           FROM placed_orders WHERE order_no IS NOT NULL GROUP BY ALL""",
    )
    strata = {(feed, day): orders for feed, day, orders in exact}
    sample_ranks = defaultdict(dict)
    relative_positions = []
    for feed, day, rank, order_no, stratum_size in collect_tuples(
        audits.order_audit_sample(spark, source)
    ):
        assert stratum_size == len(strata[feed, day])
        sample_ranks[feed, day][order_no] = rank
        relative_positions.append(
            (strata[feed, day].index(order_no) + 0.5) / stratum_size
        )
    for stratum, orders in strata.items():
        assert sorted(sample_ranks[stratum].values()) == list(
            range(1, min(25, len(orders)) + 1)
        )
    assert not relative_positions or 0.45 < mean(relative_positions) < 0.55


def test_audit_sample_depends_on_seed_not_duplicates_or_partitioning(spark, sample):
    warehouse = Warehouse.open(spark, sample)
    duplicated_df = warehouse.headers.union(warehouse.headers).repartition(7)
    baseline = row_multiset(audits.order_audit_sample(spark, warehouse))
    assert (
        row_multiset(
            audits.order_audit_sample(
                spark, warehouse.replacing(order_header=duplicated_df)
            )
        )
        == baseline
    )
    assert row_multiset(audits.order_audit_sample(spark, warehouse, seed=1)) != baseline
