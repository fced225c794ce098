"""Predict the risk that an order is cancelled and therefore removed from reported sales."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.calendar import business_date, trading_hour
from tillboard.operators.bookings import join_booking_details
from tillboard.operators.changes import HEADER_VALUES
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import LINE_PRICE, ORDER_KEY, ORDER_TIME, STYLE

CATEGORICAL_FEATURES = ["feed", "region", "brand", "part_of_day"]
NUMERIC_FEATURES = [
    "log_lines",
    "log_amount",
    "several_sizes",
    "log_units",
    "backordered",
]


def build_order_features(warehouse: Warehouse) -> DataFrame:
    """Build the features available at order time and the ``cancelled`` label for each order.

    Orders with conflicting header rows or a null status or time have no reliable label and are
    excluded. The booking cancel status is dropped to prevent label leakage.
    """
    rules = warehouse.rules
    header = F.struct(*HEADER_VALUES)
    orders = (
        warehouse.headers.groupBy(ORDER_KEY)
        .agg(F.min(header).alias("header"), F.max(header).alias("other"))
        .filter(F.col("header") == F.col("other"))
        .select(*ORDER_KEY, "header.*")
        .dropna(subset=["order_no", "order_status", ORDER_TIME])
    )
    size_hash = F.xxhash64("display_size_code")
    line_features = (
        warehouse.details.groupBy(*ORDER_KEY, STYLE)
        .agg(
            F.count("*").alias("lines"),
            F.sum(LINE_PRICE).alias("amount"),
            (F.min(size_hash) < F.max(size_hash)).alias("several_sizes"),
        )
        .groupBy(ORDER_KEY)
        .agg(
            _clipped_log1p(F.sum("lines")).alias("log_lines"),
            _clipped_log1p(F.sum("amount")).alias("log_amount"),
            F.bool_or("several_sizes").cast("double").alias("several_sizes"),
        )
    )
    booking_headers = warehouse.booking_headers.drop("order_cancel_status")
    is_backordered = F.col("stock_type").isin(*rules.backorder_types)
    booking_features = (
        join_booking_details(booking_headers, warehouse.booking_details)
        .groupBy("order_no")
        .agg(
            _clipped_log1p(F.sum("units")).alias("log_units"),
            F.bool_or(is_backordered).cast("double").alias("backordered"),
        )
    )
    return (
        orders.join(line_features, ORDER_KEY, "left")
        .join(booking_features, "order_no", "left")
        .fillna(0.0, NUMERIC_FEATURES)
        .select(
            *ORDER_KEY,
            business_date(F.col(ORDER_TIME), rules).alias("business_date"),
            (F.col("order_status") == rules.cancelled_status).alias("cancelled"),
            F.upper(F.trim("region_code")).alias("region"),
            F.upper(F.trim("brand_code")).alias("brand"),
            F.floor(trading_hour(F.col(ORDER_TIME), rules) / 3)
            .cast("string")
            .alias("part_of_day"),
            *NUMERIC_FEATURES,
        )
    )


def score_cancel_risk(training_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training orders and add ``cancel_probability`` to ``orders``.

    Falls back to the Laplace-smoothed base rate if the training data lacks either class.
    """
    n_orders, n_cancelled = training_orders.agg(
        F.count("*"), F.count_if("cancelled")
    ).first()
    if n_cancelled in (0, n_orders):
        return orders.withColumn(
            "cancel_probability", F.lit((n_cancelled + 1) / (n_orders + 2))
        )
    model = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=CATEGORICAL_FEATURES,
                outputCol="categories",
                numFeatures=2**12,
            ),
            VectorAssembler(
                inputCols=[*NUMERIC_FEATURES, "categories"], outputCol="features"
            ),
            LogisticRegression(regParam=0.005, tol=1e-5, maxIter=50),
        ]
    ).fit(training_orders.withColumn("label", F.col("cancelled").cast("double")))
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(orders).select(
        *orders.columns, probability.alias("cancel_probability")
    )


def cancel_risk_model(
    spark: SparkSession, source: Source, learn_until: date
) -> DataFrame:
    """Score the cancellation risk of orders with a business date after ``learn_until``.

    The model is trained on orders up to and including that date. ``cancelled`` is the actual
    outcome, returned for evaluation.
    """
    orders = materialize(build_order_features(Warehouse.open(spark, source)))
    is_training = F.col("business_date") <= learn_until
    scored = score_cancel_risk(orders.filter(is_training), orders.filter(~is_training))
    return scored.select(*ORDER_KEY, "cancelled", "cancel_probability")


def _clipped_log1p(value: Column) -> Column:
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))
