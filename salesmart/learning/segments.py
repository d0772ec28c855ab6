"""K-means customer segmentation on order frequency, total sales and discount usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import sales_total
from salesmart.storage.scratch import checkpoint


def segment_customers(
    facts: DataFrame, customers: DataFrame, k: int = 5, seed: int = 1
) -> DataFrame:
    """Return the order count, sales, share of discounted lines and ``cluster`` (0 to k - 1) per purchasing customer.

    Orders and sales are log-transformed, and all three features are standardized so that they carry equal weight.
    """
    customer_metrics = checkpoint(
        facts.groupBy("cust_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            sales_total().alias("total_sales"),
            F.avg((F.col("discount") > 0).cast("int")).alias("discounted_share"),
        )
        .join(customers, "cust_id", "left_semi")
    )
    if customer_metrics.isEmpty():
        return customer_metrics.withColumn("cluster", F.lit(0))
    features = F.expr(
        "array(log1p(total_orders), log1p(greatest(double(total_sales), 0)), discounted_share)"
    )
    unscaled = customer_metrics.withColumn("raw", array_to_vector(features))
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(unscaled)
        .transform(unscaled)
    )
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=k, seed=seed, maxIter=30, tol=0.01, solver="row", predictionCol="cluster"
    ).fit(scaled)
    return model.transform(scaled).select(*customer_metrics.columns, "cluster")
