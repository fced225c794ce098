"""Tests for the models on held-out data, synthetic data with known effects, and empty input."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.example import RUN_TIME, bind_date_params
from tests.support import (
    assert_close,
    row_multiset,
    create_df,
    select,
    get_shuffle_partitionings,
    collect_tuples,
    write_warehouse,
)
from tillboard import Warehouse, models
from tillboard.functions.calendar import business_date
from tillboard.models.clusters import cluster_profiles
from tillboard.models.recommendations import recommend_styles
from tillboard.sources.schemas import ORDER_TIME

cancel_risk = partial(models.cancel_risk_model, learn_until=date(2023, 12, 31))


def make_sales_tables(sales, stock=()):
    """Build tables with a single-unit order per (day in January, style, colour, size, SKU, price)."""
    tables = defaultdict(list)
    for row_id, (day, style, colour, size, sku, price) in enumerate(sales):
        order_no = f"o{row_id}"
        order_time = datetime(2024, 1, day)
        tables["order_header_a"].append(
            (order_no, "ORDER_ACCEPTANCE", order_time, "jp", "kv")
        )
        tables["order_detail_a"].append(
            (order_no, 1, "21", style, colour, size, "000", "Tee", price)
        )
        tables["allocation_a"].append((order_no, 1, sku))
        tables["booking_header"].append((row_id, order_no, None))
        tables["booking_detail"].append((row_id, sku, "CONFIRMED_STOCK", 1, "N"))
    for row_id, (sku, quantity) in enumerate(dict(stock).items()):
        tables["stock_header"].append((row_id, sku, "CONFIRMED_STOCK"))
        tables["stock_detail"].append((row_id, "AVAILABLE_STOCK", quantity))
    return tables


@pytest.mark.parametrize("name", models.__all__)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert collect_tuples(bind_date_params(getattr(models, name))(spark, empty)) == []


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, sample):
    warehouse = Warehouse.open(spark, sample)
    rows = collect_tuples(bind_date_params(models.demand_forecast)(spark, warehouse))
    daily_sales = row_multiset(
        select(sample, "SELECT l1_item_code, business_date FROM sold_lines")
    )
    styles = {
        style
        for style, day in daily_sales
        if style is not None and day <= date(2024, 1, 6)
    }
    assert row_multiset(
        (style, day, actual, naive) for style, day, _, actual, naive in rows
    ) == row_multiset(
        (
            style,
            day,
            daily_sales[style, day],
            daily_sales[style, day - timedelta(days=7)],
        )
        for style in styles
        for day in (date(2024, 1, day_of_month) for day_of_month in range(7, 14))
    )
    assert all(0 <= row[2] < math.inf for row in rows)
    forecast_error, naive_error = (
        sum(abs(row[col_index] - row[3]) for row in rows) for col_index in (2, 4)
    )
    assert forecast_error < 0.85 * naive_error

    train_headers = warehouse.headers.where(
        business_date(F.col(ORDER_TIME)) <= date(2024, 1, 6)
    )
    rows_without_holdout = collect_tuples(
        bind_date_params(models.demand_forecast)(
            spark, warehouse.replacing(order_header=train_headers)
        )
    )
    assert row_multiset(row[:3] for row in rows_without_holdout) == row_multiset(
        row[:3] for row in rows
    )


def roc_auc(labels, scores):
    labels, positives = np.asarray(labels), sum(labels)
    ranks = pd.Series(np.asarray(scores)).rank()[labels]
    return (
        (ranks.sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def labelled_orders(source):
    rows = select(
        source,
        """SELECT feed, order_no, order_status = 'CANCELLED', coalesce(upper(region_code), '?'),
                  business_date <= '2023-12-31'
           FROM (SELECT DISTINCT * FROM dated_headers WHERE order_no IS NOT NULL)
           QUALIFY count(*) OVER (PARTITION BY feed, order_no) = 1
               AND order_status IS NOT NULL AND business_date IS NOT NULL""",
    )
    return pd.DataFrame(
        rows, columns=["feed", "order_no", "cancelled", "region", "known"]
    )


def test_cancel_risk_beats_regional_baseline_without_label_leakage(spark, sample):
    warehouse = Warehouse.open(spark, sample)
    scores_df = cancel_risk(spark, warehouse)
    orders = labelled_orders(sample)
    scores = scores_df.toArrow().to_pandas()
    train = orders[orders.known]
    holdout = orders[~orders.known]
    regional_rates = holdout.region.map(train.groupby("region").cancelled.mean())
    baseline_auc = roc_auc(
        holdout.cancelled, regional_rates.fillna(train.cancelled.mean())
    )
    assert roc_auc(scores.cancelled, scores.cancel_probability) > baseline_auc + 0.03

    is_holdout = business_date(F.col(ORDER_TIME)) > date(2023, 12, 31)
    masked_status = F.when(is_holdout, F.reverse("order_status")).otherwise(
        F.col("order_status")
    )
    masked_warehouse = warehouse.replacing(
        order_header=warehouse.headers.withColumn("order_status", masked_status),
        booking_header=warehouse.booking_headers.withColumn(
            "order_cancel_status", F.lit("?")
        ),
    )
    masked_scores_df = cancel_risk(spark, masked_warehouse)
    assert_close(
        collect_tuples(masked_scores_df.drop("cancelled")),
        collect_tuples(scores_df.drop("cancelled")),
    )


@pytest.mark.parametrize("tables", ["awkward", "example"])
def test_cancel_risk_scores_every_holdout_order(spark, request, tables):
    source = request.getfixturevalue(tables)
    orders = labelled_orders(source)
    rows = collect_tuples(cancel_risk(spark, source))
    holdout = orders[~orders.known].itertuples(index=False)
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        row[:3] for row in holdout
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_price_index_matches_ols_with_style_and_date_fixed_effects(cluster, awkward):
    paid_rows = select(
        awkward, "SELECT business_date, l1_item_code, ln(price) FROM paid_lines"
    )
    lines = pd.DataFrame(paid_rows)
    date_dummies = pd.get_dummies(lines[0])
    design_matrix = np.hstack(
        [date_dummies.iloc[:, 1:], pd.get_dummies(lines[1])]
    ).astype(float)
    effects = [0, *np.linalg.lstsq(design_matrix, lines[2])[0]]
    expected = [
        (day, int(date_dummies[day].sum()), 100 * math.exp(e))
        for day, e in zip(date_dummies, effects)
    ]
    assert_close(
        collect_tuples(models.like_for_like_price_index(cluster, awkward)), expected
    )


def test_price_index_links_dates_only_through_shared_styles(spark, tmp_path):
    prices = [
        (1, "tee", 10),
        (2, "tee", 8),
        (2, "coat", 90),
        (3, "coat", 45),
        (4, "cap", 5),
    ]
    sales = [(day, style, "01", "M", style, str(price)) for day, style, price in prices]
    source = write_warehouse(tmp_path, make_sales_tables(sales))
    price_index = sorted(
        collect_tuples(models.like_for_like_price_index(spark, source))
    )
    assert [row[2] for row in price_index] == pytest.approx([100, 80, 40, None])


def test_clusters_are_compact_and_report_distance_to_centroid(spark, sample):
    sales_rows = select(
        sample,
        """SELECT l1_item_code, date_trunc('week', business_date), count(*)
           FROM sold_lines WHERE l1_item_code IS NOT NULL GROUP BY ALL""",
    )
    weekly_sales = (
        pd.DataFrame(sales_rows).pivot(index=0, columns=1, values=2).fillna(0)
    )
    line_counts = weekly_sales.sum(axis=1)
    profiles = weekly_sales.div(line_counts, axis=0)[line_counts >= 30]
    styles = models.style_demand_clusters(spark, sample).toArrow().to_pandas()
    styles = styles.set_index("l1_item_code").sort_index()
    assert styles.lines.to_dict() == line_counts[line_counts >= 30].to_dict()
    assert set(styles.cluster) == set(range(5))

    centroids = profiles.groupby(styles.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    expected_distances = distances[range(len(styles)), styles.cluster]
    assert styles.distance.to_numpy() == pytest.approx(expected_distances)
    assert (distances.argmin(axis=1) == styles.cluster).mean() >= 0.95
    assert (styles.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("different", [1, 3, 5])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, different):
    shares = [0.5 + i * 1e-12 for i in range(different)] + [0.5] * 200
    profiles = create_df(
        spark, [([share, 1 - share],) for share in shares], profile="array<double>"
    )
    rows = collect_tuples(cluster_profiles(profiles, clusters=5, seed=0))
    assert len({cluster for _, cluster, _ in rows}) == different
    assert len({(profile[0], cluster) for profile, cluster, _ in rows}) == different


def test_departments_are_predicted_from_item_names(spark, large_sample):
    styles = (
        bind_date_params(models.department_fill_in)(spark, large_sample)
        .toArrow()
        .to_pandas()
    )
    assert (
        styles.predicted_department.notna().all()
        and styles.known_department.isna().any()
    )
    assert styles.groupby("item_name").predicted_department.nunique().max() == 1
    labelled = styles.dropna()
    num_errors = (labelled.known_department != labelled.predicted_department).sum()
    assert len(labelled) >= 100
    assert (
        num_errors
        <= (len(labelled) - labelled.known_department.value_counts().max()) / 4
    )


def test_departments_are_predicted_for_new_and_unlabelled_styles(spark, tmp_path):
    def make_line(order_no, department, style, item_name):
        return order_no, 1, department, style, "01", "M", "000", item_name, "10"

    tables = {
        "order_header_a": [
            ("old", "ORDER_ACCEPTANCE", "2023-12-24 17:59:59", "jp", "kv"),
            ("new", "ORDER_ACCEPTANCE", "2023-12-24 18:00:00", "jp", "kv"),
        ],
        "order_detail_a": [
            make_line("old", "21", "s1", "Rib Tee"),
            make_line("old", "21", "s2", "Wool Tee"),
            make_line("old", "25", "s3", "Wool Coat"),
            make_line("old", None, "s4", "Ｒｉｂ　ＣＯＡＴ"),
            make_line("new", "25", "s5", "Long Tee"),
            make_line("new", "25", "s6", ""),
            make_line("new", "25", "s7", None),
        ],
    }
    source = write_warehouse(tmp_path, tables)
    assert sorted(
        collect_tuples(bind_date_params(models.department_fill_in)(spark, source))
    ) == [
        ("s4", "Ｒｉｂ　ＣＯＡＴ", None, "25"),
        ("s5", "Long Tee", "25", "21"),
        ("s6", "", "25", "21"),
    ]
    untrained_predictions = collect_tuples(
        models.department_fill_in(spark, source, new_from=date(2023, 1, 1))
    )
    assert [row[3] for row in untrained_predictions] == [None] * 6


def get_validated_suggestions(spark, source):
    """Return validated suggestions per style, training basket counts per style, and holdout baskets."""
    baskets = select(
        source,
        """SELECT min(business_date) <= '2024-01-06', list(DISTINCT l1_item_code)
           FROM sold_lines WHERE l1_item_code IS NOT NULL GROUP BY feed, order_no""",
    )
    style_counts = Counter(
        style for is_train, basket in baskets if is_train for style in basket
    )
    rows_by_style = defaultdict(list)
    for style, *suggestion in sorted(
        collect_tuples(bind_date_params(models.basket_recommendations)(spark, source))
    ):
        rows_by_style[style].append(suggestion)
    assert rows_by_style.keys() == style_counts.keys()
    suggestions = {}
    for style, rows in rows_by_style.items():
        ranks, suggested_styles, scores = zip(*rows)
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        suggestions[style] = {
            other
            for other in suggested_styles
            if other in style_counts and other != style
        }
        assert len(suggestions[style]) == 5
    return (
        suggestions,
        style_counts,
        [set(basket) for is_train, basket in baskets if not is_train],
    )


def test_every_style_gets_five_distinct_suggestions(cluster, awkward):
    get_validated_suggestions(cluster, awkward)


def test_suggestions_beat_popularity_baseline_on_holdout_baskets(spark, large_sample):
    suggestions, style_counts, holdout_baskets = get_validated_suggestions(
        spark, large_sample
    )
    top_styles = sorted(style_counts, key=lambda style: (-style_counts[style], style))[
        :6
    ]
    best_sellers = {
        style: set([other for other in top_styles if other != style][:5])
        for style in style_counts
    }

    def count_hits(suggestions_by_style):
        return sum(
            len(basket & suggestions_by_style.get(style, set()))
            for basket in holdout_baskets
            for style in basket
        )

    assert count_hits(suggestions) > 1.2 * count_hits(best_sellers)


@pytest.mark.parametrize("small_basket", [4, 100])
def test_suggestions_match_brute_force_pair_scoring(cluster, small_basket):
    rng = random.Random(1)
    styles = [f"s{i:02d}" for i in range(60)]
    baskets = [set(rng.sample(styles, size)) for size in [2, 3, 4] * 25 + [20, 30, 45]]
    style_counts = Counter(style for basket in baskets for style in basket)
    expected = []
    for style in style_counts:
        smoothed_counts = {
            other: sum({style, other} <= basket for basket in baskets)
            + 100 * (count / len(baskets))
            for other, count in style_counts.items()
            if other != style
        }
        top_styles = sorted(
            smoothed_counts, key=lambda other: (-smoothed_counts[other], other)
        )[:5]
        for rank, other in enumerate(top_styles, 1):
            expected.append(
                (
                    style,
                    rank,
                    other,
                    smoothed_counts[other] / (style_counts[style] + 100),
                )
            )

    rows = [
        ("a", str(basket_id), style)
        for basket_id, basket in enumerate(baskets)
        for style in basket
    ]
    baskets_df = create_df(
        cluster, rows, feed="string", order_no="string", style="string"
    )
    assert_close(
        collect_tuples(recommend_styles(baskets_df, 5, small_basket)), expected
    )


def test_suggestions_avoid_pair_explosion_on_large_baskets(spark):
    baskets_df = spark.range(100_000).selectExpr(
        "'a' feed", "id % 2 order_no", "id DIV 2 style"
    )
    suggestions = row_multiset(
        recommend_styles(baskets_df, 5).select("suggested_style", "score")
    )
    assert suggestions == {**{(style, 1): 49_999 for style in range(5)}, (5, 1): 5}


def test_replenishment_brings_net_stock_up_to_target(spark, tmp_path):
    # Demand of two units a day over two days, with a three-day lead time, gives a target of 6.
    steady_skus = ["deficit", "oversold", "unknown", "enough"]
    sale_days = {sku: [13, 13, 14, 14] for sku in steady_skus}
    sale_days |= {"oversold": sale_days["oversold"] + [15] * 9, "new": [15, 15]}
    sales = [
        (day, "tee", "01", "M", sku, "10")
        for sku in sale_days
        for day in sale_days[sku]
    ]
    stock = {"deficit": -8, "oversold": 7, "enough": 6, "new": 1, "unsold": -2}
    source = write_warehouse(tmp_path, make_sales_tables(sales, stock))
    plan = models.replenishment_plan(
        spark, source, RUN_TIME, history_days=2, lead_days=3
    )
    assert dict(collect_tuples(plan.select("l3_item_code", "order_units"))) == {
        "deficit": 14,
        "oversold": 8,
        "unknown": 6,
        "new": 1,
        "unsold": 2,
    }


def test_lost_sales_estimate_shuffles_lines_by_order_once(
    cluster, example, stored_plans, monkeypatch
):
    monkeypatch.setattr("tillboard.session.ROWS_PER_TASK", 16)
    models.lost_sales_estimate(cluster, example)
    assert (
        len(get_shuffle_partitionings(stored_plans, "order_no", "display_size_code"))
        == 1
    )
    assert (
        len(get_shuffle_partitionings(stored_plans, "order_detail_no", "l3_item_code"))
        == 1
    )


def test_lost_sales_estimate_matches_simulated_stockout(spark, tmp_path):
    # Daily units for days 1-10 and days 11-20. The filler SKU keeps the daily total constant.
    daily_units = {
        ("tee", "01", "M", "sold out"): (10, 0),
        ("tee", "01", "L", "other size"): (10, 13),
        ("tee", "09", "M", "other colour"): (10, 12),
        ("cap", "01", "F", "old code"): (5, 0),
        ("cap", "01", "F", "new code"): (0, 5),
        ("coat", "01", "M", "withdrawn"): (5, 0),
        ("coat", "01", "L", "withdrawn with stock"): (5, 0),
        ("bag", "00", "F", "filler"): (5, 20),
    }
    sales = [
        (day, *item, "20")
        for item, units in daily_units.items()
        for day in range(1, 21)
        for _ in range(units[day > 10])
    ]
    stock = {sku: 9 for *_, sku in daily_units} | {
        "sold out": 0,
        "old code": 0,
        "withdrawn": 0,
    }
    source = write_warehouse(tmp_path, make_sales_tables(sales, stock))
    estimates = {
        row[0]: row[4:]
        for row in collect_tuples(models.lost_sales_estimate(spark, source))
    }

    assert estimates.keys() == {"sold out", "withdrawn"}
    last_sale_date, *units, lost_revenue = estimates["sold out"]
    assert last_sale_date == date(2024, 1, 10)
    assert units == pytest.approx([100, 30, 20, 50], abs=3)
    assert lost_revenue == round(Decimal(20 * units[3]), 2)
    assert estimates["withdrawn"][1:] == (0, 0, 0, 0, 0)


def test_stockout_losses_scale_with_daily_sales_volume(spark, tmp_path):
    # In stock, the tee accounts for 2 of 10 units. Out of stock, it has 1 of 40 against an expected 8.
    units = {(1, "tee"): 2, (1, "bag"): 8, (2, "tee"): 1, (2, "bag"): 39}
    sales = [
        (day, sku, "01", "M", sku, "10")
        for day, sku in units
        for _ in range(units[day, sku])
    ]
    movements = [("tee", 2), ("tee", -2), ("bag", 99), ("cap", -1)]
    ledger = [
        (n, datetime(2024, 1, 1), sku, None, delta)
        for n, (sku, delta) in enumerate(movements)
    ]
    source = write_warehouse(
        tmp_path, make_sales_tables(sales) | {"stock_movement": ledger}
    )
    losses = models.stockout_losses(spark, source, date(2024, 1, 1), date(2024, 1, 2))
    assert_close(
        collect_tuples(losses), [("tee", 1, 1, 8.0, 7.0), ("cap", 2, 0, None, None)]
    )


def test_unmet_demand_equals_substituted_plus_lost_units(spark, sample):
    rows = collect_tuples(models.lost_sales_estimate(spark, sample))
    sold_out_skus = select(
        sample, "SELECT l3_item_code FROM positions WHERE total_stock <= 0"
    )
    assert rows and row_multiset(row[:1] for row in rows) <= row_multiset(sold_out_skus)
    for unmet_demand, *components in (row[5:9] for row in rows):
        assert min(components) >= 0 and sum(components) == pytest.approx(unmet_demand)
