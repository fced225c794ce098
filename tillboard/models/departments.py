"""Predict the department of new or unclassified styles from their item names."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.text import normalize_name
from tillboard.operators.items import resolve_item_attributes
from tillboard.plans import facts
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import DEPARTMENT, STYLE


def with_name_words(styles: DataFrame) -> DataFrame:
    """Add a ``words`` column with the distinct tokens of the normalised ``item_name``.

    The last token usually names the garment type, so it is also added as a separate feature.
    """
    tokenized = styles.withColumn(
        "words", F.split(normalize_name("item_name"), r"[^\p{L}\p{N}]+")
    )
    last_token = F.concat(F.element_at("words", -1), F.lit("."))
    return tokenized.withColumn(
        "words", F.array_append(F.array_distinct("words"), last_token)
    )


def predict_departments(training: DataFrame, styles: DataFrame) -> DataFrame:
    """Add ``predicted_department`` using naive Bayes on ``words``; null without training data."""
    if training.isEmpty():
        return styles.withColumn("predicted_department", F.lit(None).cast("string"))
    indexer = StringIndexer(inputCol="known_department", outputCol="label").fit(
        training
    )
    model = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="features"),
            NaiveBayes(smoothing=0.1),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_department",
                labels=indexer.labels,
            ),
        ]
    ).fit(indexer.transform(training))
    return model.transform(styles).select(*styles.columns, "predicted_department")


def department_fill_in(
    spark: SparkSession, source: Source, new_from: date
) -> DataFrame:
    """Predict a department for styles that have none or were first sold on or after ``new_from``.

    The model is trained on all other styles, using each one's most frequent name and department.
    """
    lines = facts.get_style_lines(Warehouse.open(spark, source))
    styles = resolve_item_attributes(lines, STYLE, ["item_name", DEPARTMENT])
    styles = styles.withColumnRenamed(DEPARTMENT, "known_department")
    styles = materialize(with_name_words(styles.filter(F.col("item_name").isNotNull())))
    is_training = F.col("known_department").isNotNull() & (
        F.col("first_business_date") < new_from
    )
    predictions = predict_departments(
        styles.filter(is_training), styles.filter(~is_training)
    )
    return predictions.select(
        STYLE, "item_name", "known_department", "predicted_department"
    )
