"""Predict an order's return probability with logistic regression on its discount, size, lead time and categories."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.analytics.products import returned_orders
from salesmart.functions.dates import parse_date_id
from salesmart.storage import files
from salesmart.warehouse.star import join_dimensions

# Feature hashing supports any number of categories without building a vocabulary.
NUM_HASH_FEATURES = 1 << 14

# Longer lead times are assumed to add no further risk. The cap also limits the effect of incorrect ship dates.
MAX_LEAD_TIME_DAYS = 30

_NUM_NUMERIC_FEATURES = 4


def build_order_features(
    facts: DataFrame,
    products: DataFrame,
    return_flags: DataFrame,
    max_lead_days: int = MAX_LEAD_TIME_DAYS,
) -> DataFrame:
    """Build one row per order with ``last_date_id``, ``features``, ``categories`` and the ``returned`` label."""
    lead_days = F.datediff(
        parse_date_id("ship_date_id"), parse_date_id("order_date_id")
    )
    lines = join_dimensions(facts, products.select("prod_id", "category"), how="left")
    features = [
        F.expr("avg(least(greatest(double(discount), 0), 1))"),
        F.log(F.count("*")),
        F.log1p(F.greatest(F.sum(F.col("sales").cast("double")), F.lit(0))),
        F.least(F.greatest(F.max(lead_days), F.lit(0)), F.lit(max_lead_days)),
    ]
    orders = lines.groupBy("order_id").agg(
        F.max("order_date_id").alias("last_date_id"),
        F.array(*features).alias("features"),
        F.collect_set("category").alias("categories"),
    )
    return orders.join(returned_orders(return_flags), "order_id", "left").withColumn(
        "returned", F.isnotnull("returned")
    )


def _with_feature_vector(orders: DataFrame) -> DataFrame:
    featurized = orders.withColumn("measures", array_to_vector(F.col("features")))
    for transformer in (
        HashingTF(
            numFeatures=NUM_HASH_FEATURES, inputCol="categories", outputCol="touched"
        ),
        Normalizer(p=1.0, inputCol="touched", outputCol="shares"),
        VectorSizeHint(
            inputCol="measures", size=_NUM_NUMERIC_FEATURES, handleInvalid="optimistic"
        ),
        VectorAssembler(inputCols=["measures", "shares"], outputCol="vector"),
    ):
        featurized = transformer.transform(featurized)
    return featurized


@dataclass(frozen=True)
class ReturnsModel:
    """A fitted return classifier. Falls back to a constant ``return_rate`` if the training data lacks either class."""

    return_rate: float
    regression: LogisticRegressionModel | None

    @classmethod
    def train(cls, orders: DataFrame) -> ReturnsModel:
        """Fit the model on the output of :func:`build_order_features`."""
        training_data = _with_feature_vector(orders).selectExpr(
            "vector", "double(returned) AS label"
        )
        return_rate = training_data.agg(F.avg("label")).first()[0] or 0.0
        estimator = LogisticRegression(
            featuresCol="vector", probabilityCol="chances", regParam=0.001, tol=1e-5
        )
        return cls(
            return_rate, estimator.fit(training_data) if 0 < return_rate < 1 else None
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        if self.regression:
            self.regression.save(f"{path}/regression")
        files.create_text_file(
            spark,
            f"{path}/settings.json",
            json.dumps({"return_rate": self.return_rate}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReturnsModel:
        """Load a model written by :meth:`save`."""
        settings = json.loads(files.read_text(spark, f"{path}/settings.json"))
        has_regression = files.exists(spark, f"{path}/regression")
        return cls(
            **settings,
            regression=(
                LogisticRegressionModel.load(f"{path}/regression")
                if has_regression
                else None
            ),
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add each order's return ``probability`` to the output of :func:`build_order_features`."""
        if not self.regression:
            return orders.withColumn("probability", F.lit(self.return_rate))
        scored = self.regression.transform(_with_feature_vector(orders))
        return scored.select(
            *orders.columns, vector_to_array(F.col("chances"))[1].alias("probability")
        )
