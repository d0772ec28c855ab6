"""Machine learning jobs on the stored star schema. Jobs that take a ``year`` train only on earlier orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics.products import monthly_sales
from salesmart.functions.dates import is_before_year
from salesmart.learning import (
    forecast,
    line_profit,
    order_returns,
    recommendations,
    segments,
)
from salesmart.model import CUSTOMER_DIM, PRODUCT_DIM, SALES_FACT, STG_RETURNS
from salesmart.storage.scratch import checkpoint, materialize
from salesmart.storage.store import Store
from salesmart.warehouse.star import join_dimensions

PROFIT_MODEL = "line_profit_model"
RETURNS_MODEL = "order_returns_model"


def predict_line_profit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2023,
    cost_shares: Sequence[float] = line_profit.VALID_COST_RATIO_RANGE,
) -> DataFrame:
    """Predict profit for fact rows from ``year`` onward, to help detect incorrectly recorded values.

    Fits each product's cost ratio on fact rows before ``year`` and saves the model. Lines with a ratio outside the
    ``cost_shares`` range are treated as errors and excluded from training. Returns the holdout rows with their recorded
    ``profit`` and the saved model's ``predicted_profit``.
    """
    facts, products = Store(spark, data_dir).read_all(SALES_FACT, PRODUCT_DIM)
    is_train = is_before_year("order_date_id", year)
    store = Store(spark, output_dir)
    with store.transaction() as txn:
        txn.replace(
            PROFIT_MODEL,
            line_profit.train(facts.filter(is_train), products, cost_shares),
        )
    predictions = line_profit.predict(facts.filter(~is_train), store.read(PROFIT_MODEL))
    return predictions.select("sales_id", "profit", "predicted_profit")


def predict_order_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2023,
    longest_wait: int = order_returns.MAX_LEAD_TIME_DAYS,
) -> DataFrame:
    """Predict the return probability of each order from ``year`` onward.

    Fits a logistic regression on orders before ``year`` and saves it. Returns the holdout orders with their
    ``returned`` label and the saved model's ``probability``, computed without their return flags. Lead time is capped
    at ``longest_wait`` days, on the assumption that longer delays add no further risk.
    """
    facts, products, return_flags = Store(spark, data_dir).read_all(
        SALES_FACT, PRODUCT_DIM, STG_RETURNS
    )
    order_features = checkpoint(
        order_returns.build_order_features(facts, products, return_flags, longest_wait)
    )
    is_train = is_before_year("last_date_id", year)
    with Store(spark, output_dir).transaction() as txn:
        model_dir = txn.new_folder(RETURNS_MODEL)
        order_returns.ReturnsModel.train(order_features.filter(is_train)).save(
            spark, model_dir
        )
    predictions = order_returns.ReturnsModel.load(spark, model_dir).predict(
        order_features.filter(~is_train)
    )
    return predictions.select("order_id", "returned", "probability")


def cluster_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster customers with orders into ``k`` segments by purchase frequency, spend and discount level.

    Returns each customer's three features and ``cluster`` label. Labels are unordered.
    """
    return segments.segment_customers(
        *Store(spark, data_dir).read_all(SALES_FACT, CUSTOMER_DIM), k
    )


def recommend_products(
    spark: SparkSession, data_dir: str, year: int = 2023, k: int = 10
) -> DataFrame:
    """Recommend ``k`` products that each customer has not bought, using collaborative filtering.

    Only purchases before ``year`` are used. ``position`` ranks the recommendations by descending ``score``.
    """
    facts, customers, products = Store(spark, data_dir).read_all(
        SALES_FACT, CUSTOMER_DIM, PRODUCT_DIM
    )
    history = facts.filter(is_before_year("order_date_id", year))
    purchases = join_dimensions(
        history, customers.select("cust_id"), products.select("prod_id", "product_id")
    )
    return recommendations.recommend(purchases, k)


def forecast_category_sales(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Forecast each category's monthly sales for ``year`` from the trend and seasonality of prior years.

    Returns twelve rows per category, with ``actual_sales`` alongside the forecast for evaluating forecast error.
    """
    monthly = materialize(
        monthly_sales(*Store(spark, data_dir).read_all(SALES_FACT, PRODUCT_DIM)).drop(
            "total_profit"
        )
    )
    return forecast.forecast_year(monthly, year)
