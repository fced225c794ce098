"""Price elasticity and like-for-like price index models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.calendar import week_start
from tillboard.functions.measures import line_count
from tillboard.operators.quantiles import MEDIAN, exact_quantiles
from tillboard.plans import facts
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import DEPARTMENT, STYLE


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the price elasticity of a style's sales share for each department.

    Elasticity is the least-squares slope of log weekly share on log weekly median price, with style
    fixed effects, so only within-style price changes contribute. It is null if there are none.
    """
    lines = facts.get_paid_lines(Warehouse.open(spark, source))
    lines = lines.withColumn("week", week_start(F.col("business_date")))
    observations = materialize(
        exact_quantiles(lines, [DEPARTMENT, STYLE, "week"], "price", {"price": MEDIAN})
    )
    weekly_totals = observations.groupBy("week").agg(
        F.sum("copies").alias("week_lines")
    )
    log_price = F.log("price")
    log_share = F.log(F.col("copies") / F.col("week_lines"))
    has_price_change = F.min("price") < F.max("price")
    return (
        # Safe to broadcast: one row per calendar week.
        observations.join(F.broadcast(weekly_totals), "week")
        .groupBy(DEPARTMENT, STYLE)
        .agg(
            F.count("*").alias("observations"),
            F.when(has_price_change, F.regr_sxy(log_share, log_price)).alias("sxy"),
            F.when(has_price_change, F.regr_sxx(log_share, log_price)).alias("sxx"),
        )
        .groupBy(DEPARTMENT)
        .agg(
            F.count("*").alias("styles"),
            F.sum("observations").alias("observations"),
            F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )


def like_for_like_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a daily price index (first day = 100) that controls for the mix of styles sold.

    Log price is regressed on style and date fixed effects by least squares over all lines. The
    style effects are eliminated on the executors. This leaves one equation per date, regardless of
    the number of styles and lines, and that system is solved exactly. The index is null for dates
    that are not connected to the first date through shared styles.
    """
    daily_sales = materialize(
        facts.get_paid_lines(Warehouse.open(spark, source))
        .groupBy(STYLE, F.unix_date("business_date").alias("day"))
        .agg(
            line_count().alias("lines"),
            F.sum(F.log("price") * F.col("copies")).alias("log_sum"),
        )
    )
    totals = (
        daily_sales.groupBy("day")
        .agg(F.sum("lines").alias("lines"))
        .toArrow()
        .sort_by("day")
    )
    adjacency, residuals = _build_normal_equations(
        daily_sales, totals["day"].to_numpy()
    )
    effects = pa.array(_solve_date_effects(adjacency, residuals), from_pandas=True)
    return spark.createDataFrame(totals.append_column("effect", effects)).select(
        F.date_from_unix_date("day").alias("business_date"),
        "lines",
        (100 * F.exp("effect")).alias("price_index"),
    )


def _build_normal_equations(
    sales: DataFrame, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the normal equations for the date effects as ``(adjacency, residuals)``.

    ``adjacency[i, j]`` is the edge weight between two dates, based on their shared styles.
    ``residuals[i]`` is the sum of a date's log price deviations from their style means.
    """

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(days), len(days) + 1))
        for styles in (batch for batch in batches if len(batch)):
            style_idx = np.repeat(np.arange(len(styles)), styles["day"].map(len))
            cell_idx = style_idx, np.searchsorted(
                days, np.concatenate(styles["day"].to_numpy())
            )
            line_counts, log_sums = np.zeros((2, len(styles), len(days)))
            line_counts[cell_idx] = np.concatenate(styles["lines"].to_numpy())
            log_sums[cell_idx] = np.concatenate(styles["log_sum"].to_numpy())
            shares = line_counts / line_counts.sum(axis=1, keepdims=True)
            sums[:, :-1] += shares.T @ line_counts
            sums[:, -1] += log_sums.sum(axis=0) - shares.T @ log_sums.sum(axis=1)
        (nonzero_idx,) = sums.ravel().nonzero()
        yield pd.DataFrame({"place": nonzero_idx, "value": sums.ravel()[nonzero_idx]})

    matrix_entries = (
        sales.groupBy(STYLE)
        .agg(F.collect_list(F.struct("day", "lines", "log_sum")).alias("sold"))
        .select("sold.day", "sold.lines", "sold.log_sum")
        .mapInPandas(aggregate_partition, "place bigint, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = np.zeros((len(days), len(days) + 1))
    sums.flat[matrix_entries["place"].to_numpy()] = matrix_entries["value"].to_numpy()
    return sums[:, :-1], sums[:, -1]


def _solve_date_effects(adjacency: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solve for each date's effect relative to the first date; NaN if it is not connected to it."""
    visited = frontier = np.arange(len(residuals)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    effects = np.where(visited, 0.0, np.nan)
    free_idx = np.flatnonzero(visited)[1:]
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], residuals[free_idx]
    )
    return effects
