"""Recommend products bought by customers with similar purchase histories.

Customers are assigned to a fixed number of clusters, and each cluster ranks the whole catalogue by how many of its
members bought each product. A customer is recommended the top-ranked products they have not bought. This avoids a
customer-product cross join: the cost is linear in the number of purchases plus products.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import zero_if_null
from salesmart.operators.joins import join_lookup
from salesmart.operators.numbering import add_row_numbers
from salesmart.operators.relational import top_k_per_group
from salesmart.session import run_concurrently
from salesmart.storage.scratch import checkpoint, materialize

# Products are hashed into this many buckets, which bounds the feature vector size regardless of catalogue size.
NUM_HASH_FEATURES = 4096

# Weight of a buyer from any cluster, relative to a buyer from the customer's own cluster.
OUT_OF_CLUSTER_WEIGHT = 0.02

# Long rank ranges are split into blocks of this size, so that no single task has to explode a whole range.
_BLOCK_SIZE = 1024


def cluster_by_purchases(
    purchases: DataFrame, popularity: DataFrame, groups: int, seed: int
) -> DataFrame:
    """Return each customer's cluster ID (``taste``) and number of purchased products (``bought``)."""
    bucket = (
        F.pmod(F.xxhash64("product_id"), F.lit(NUM_HASH_FEATURES))
        .cast("string")
        .alias("slot")
    )
    buyer_counts = dict(sorted(popularity.groupBy(bucket).sum("buyers").collect()))
    customer_buckets = purchases.groupBy("cust_id").agg(
        F.count("*").alias("bought"), F.collect_set(bucket).alias("slots")
    )
    features = checkpoint(customer_buckets)
    max_buyers = max(buyer_counts.values())
    # Down-weight very popular products, which carry little signal, and very rare ones, which few customers share.
    weights = [
        math.log1p(max_buyers / count) * math.log1p(count)
        for count in buyer_counts.values()
    ]
    for transformer in (
        CountVectorizerModel.from_vocabulary(
            list(buyer_counts), inputCol="slots", outputCol="owned"
        ),
        ElementwiseProduct(scalingVec=weights, inputCol="owned", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ):
        features = transformer.transform(features)
    model = KMeans(
        k=groups, seed=seed, maxIter=10, tol=0.01, solver="row", predictionCol="taste"
    ).fit(features)
    return model.transform(features).select("cust_id", "taste", "bought")


def recommend(
    purchases: DataFrame, k: int = 10, groups: int = 12, seed: int = 1
) -> DataFrame:
    """Return the top ``k`` unpurchased products per customer, given rows of ``cust_id`` and ``product_id``."""
    spark = purchases.sparkSession
    purchases = checkpoint(purchases.select("cust_id", "product_id").distinct())
    popularity = checkpoint(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    if popularity.isEmpty():
        return purchases.selectExpr(
            "cust_id", "1 AS position", "product_id", "0D AS score"
        )
    clusters, catalogue_size = run_concurrently(
        spark,
        lambda: materialize(cluster_by_purchases(purchases, popularity, groups, seed)),
        popularity.count,
    )

    clustered_purchases = join_lookup(
        purchases, clusters, "cust_id", "inner", spread_by="product_id"
    )
    cluster_buyer_counts = clustered_purchases.groupBy("taste", "product_id").count()
    scores = (
        popularity.withColumn(
            "taste", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
        )
        .join(cluster_buyer_counts, ["taste", "product_id"], "left")
        .select(
            "taste",
            "product_id",
            (zero_if_null("count") + F.col("buyers") * OUT_OF_CLUSTER_WEIGHT).alias(
                "score"
            ),
        )
    )
    rankings = add_row_numbers(
        scores, ["taste", F.desc("score"), "product_id"], "place", start=0
    ).drop("taste")

    # For a customer who bought n products, the cluster's top n + k are enough to find k unpurchased ones.
    rank_ranges = clusters.selectExpr(
        "cust_id",
        f"taste * {catalogue_size}L AS first",
        f"taste * {catalogue_size}L + least(bought + {k}, {catalogue_size}) - 1 AS last",
    )
    blocks = rank_ranges.selectExpr(
        "cust_id", "last", f"explode(sequence(first, last, {_BLOCK_SIZE})) AS block"
    )
    candidate_ranks = blocks.repartition("cust_id", "block").selectExpr(
        "cust_id",
        f"explode(sequence(block, least(block + {_BLOCK_SIZE - 1}, last))) AS place",
    )
    candidates = join_lookup(
        candidate_ranks, rankings, "place", "inner", spread_by="cust_id", exploded=True
    )
    unpurchased = candidates.join(purchases, ["cust_id", "product_id"], "left_anti")
    return top_k_per_group(unpurchased, ["cust_id"], ["place"], k).select(
        "cust_id", "position", "product_id", "score"
    )
