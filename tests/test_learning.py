"""Tests that models beat simple baselines on holdout data, avoid data leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from salesmart.learning.order_returns import ReturnsModel
from salesmart.learning.recommendations import recommend
from salesmart.plans import learning as jobs
from salesmart.plans.shared_sql import day
from salesmart.storage.store import Store
from tests.compare import JOBS, connect_duckdb, collect_sorted_rows
from tests.rows import INPUT_TABLES, make_fact, write_tables

HOLDOUT_DATE_ID = 20230101
SINGLE_ROW_DIMENSIONS = {
    "customer_dim": [(1, "C", "Ash")],
    "product_dim": [(1, "P", "Saw", "Tools", "Saws", "Trade")],
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    facts = [make_fact(1), make_fact(2, order_date_id=20230505)]
    return write_tables(
        tmp_path_factory.mktemp("tiny"), sales_fact=facts, **SINGLE_ROW_DIMENSIONS
    )


@pytest.fixture(params=["sample", "awkward", "tiny", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_line_profit(spark, folder, sample):
    facts = (
        connect_duckdb(folder)
        .sql("SELECT sales_id, order_date_id, sales, profit FROM sales_fact ORDER BY 1")
        .fetchall()
    )
    training, holdout = (
        [row for row in facts if (row[1] < HOLDOUT_DATE_ID) == is_training]
        for is_training in (True, False)
    )
    predictions = collect_sorted_rows(jobs.predict_line_profit(spark, folder))
    assert [row[:2] for row in predictions] == [(row[0], row[3]) for row in holdout]
    assert all(math.isfinite(row[2]) for row in predictions)
    if folder == sample:
        margin = sum(row[3] for row in training) / sum(row[2] for row in training)
        baseline_error = sum(
            abs(profit - sales * margin) for _, _, sales, profit in holdout
        )
        assert sum(
            abs(float(profit) - prediction) for _, profit, prediction in predictions
        ) < 0.25 * float(baseline_error)


def area_under_curve(scores, labels):
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def test_order_returns(spark, folder, sample, tmp_path):
    orders = connect_duckdb(folder).sql(
        f"""SELECT order_id, order_id IN (SELECT order_id FROM stg_returns WHERE returned) AS returned,
            avg(discount) AS discount
        FROM sales_fact GROUP BY order_id HAVING max(order_date_id) >= {HOLDOUT_DATE_ID} ORDER BY order_id"""
    )
    predictions = collect_sorted_rows(
        jobs.predict_order_returns(spark, folder, tmp_path)
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in orders.fetchall()]
    assert all(0 <= row[2] <= 1 for row in predictions)
    if folder == sample:
        orders_pdf = orders.df().assign(probability=[row[2] for row in predictions])
        assert area_under_curve(
            orders_pdf.probability, orders_pdf.returned
        ) > area_under_curve(orders_pdf.discount, orders_pdf.returned)
        assert ReturnsModel.load(
            spark, Store(spark, tmp_path).folders(jobs.RETURNS_MODEL)[0]
        ).regression


def test_customer_segments(spark, folder, sample):
    expected_features = connect_duckdb(folder).sql(
        """SELECT cust_id, count(DISTINCT order_id), sum(sales), avg((discount > 0)::INTEGER)
        FROM sales_fact SEMI JOIN customer_dim USING (cust_id) GROUP BY 1 ORDER BY 1"""
    )
    actual = collect_sorted_rows(jobs.cluster_customers(spark, folder))
    assert [row[:4] for row in actual] == [
        (*row[:3], pytest.approx(row[3])) for row in expected_features.fetchall()
    ]
    clusters = np.array([row[4] for row in actual])
    assert set(clusters) <= set(range(5))
    if folder == sample:
        points = np.array(
            [(math.log1p(row[1]), math.log1p(max(row[2], 0)), row[3]) for row in actual]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert len(set(clusters)) == 5
        centroids = np.array(
            [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
        )
        assert (
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            == clusters
        ).mean() > 0.95
        assert ((points - centroids[clusters]) ** 2).sum() < 0.45 * (points**2).sum()


def test_recommendations(spark, folder, sample):
    purchases = connect_duckdb(folder).sql(
        f"""SELECT DISTINCT cust_id, product_id, order_date_id < {HOLDOUT_DATE_ID}
        FROM sales_fact JOIN product_dim USING (prod_id) SEMI JOIN customer_dim USING (cust_id)"""
    )
    training = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_training in purchases.fetchall():
        (training if is_training else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in training.values() for product in products
    )
    for customer, *rest in collect_sorted_rows(jobs.recommend_products(spark, folder)):
        recommendations[customer].append(rest)

    assert set(recommendations) <= set(training)
    hits = best_seller_hits = 0
    for customer, products in training.items():
        candidates = sorted(
            set(buyer_counts) - products,
            key=lambda product: (-buyer_counts[product], product),
        )
        positions, recommended_ids, scores = (
            [row[column] for row in recommendations[customer]] for column in range(3)
        )
        assert positions == list(range(1, len(candidates[:10]) + 1))
        assert len(set(recommended_ids) & set(candidates)) == len(
            recommended_ids
        ) and scores == sorted(scores, reverse=True)
        hits += len(holdout[customer] & set(recommended_ids))
        best_seller_hits += len(holdout[customer] & set(candidates[:10]))
    if folder == sample:
        assert hits > 1.3 * best_seller_hits


def test_recommendations_distinguish_long_tail_preferences(spark):
    best_sellers = [
        (customer, f"best-{n}") for customer in range(60) for n in range(300)
    ]
    long_tail = [
        (customer, f"niche-{customer % 2}-{n}")
        for customer in range(60)
        for n in range(30)
    ]
    purchases = best_sellers + [
        row for row in long_tail if not row[1].endswith(f"-{row[0] // 2}")
    ]
    recommendations_df = recommend(
        spark.createDataFrame(purchases, "cust_id long, product_id string"),
        k=2,
        groups=2,
    )
    first_ranked, second_ranked = (
        recommendations_df.filter(f"position = {position}").orderBy("cust_id").collect()
        for position in (1, 2)
    )
    assert [row.product_id for row in first_ranked] == [
        f"niche-{customer % 2}-{customer // 2}" for customer in range(60)
    ]
    assert all(
        first.score > 10 * second.score
        for first, second in zip(first_ranked, second_ranked)
    )


def test_returns_model_learns_from_rarest_category(spark, tmp_path):
    products = [
        (n, f"P{n}", "Item", f"Kind {n % 25}", "Any", "Trade") for n in range(49)
    ]
    facts = [
        make_fact(n, prod_id=n % 25, order_date_id=20220301 if n < 1000 else 20230301)
        for n in range(1025)
    ]
    returns = [(f"F-{n}", True) for n in range(24, 1025, 25)]
    data_dir = write_tables(
        tmp_path, sales_fact=facts, product_dim=products, stg_returns=returns
    )
    predictions = jobs.predict_order_returns(spark, data_dir).collect()
    assert len(predictions) == 25 and all(
        row.returned == (row.probability > 0.5) for row in predictions
    )


def test_forecast(spark, folder, sample):
    monthly_sales = connect_duckdb(folder).sql(
        f"""SELECT category, order_date_id // 10000, order_date_id // 100 % 100, sum(sales)
        FROM sales_fact JOIN product_dim USING (prod_id) WHERE {day("order_date_id")} IS NOT NULL GROUP BY ALL"""
    )
    sales = defaultdict(int, {row[:3]: row[3] for row in monthly_sales.fetchall()})
    training_categories = sorted(
        {category for category, year, _ in sales if year < 2023}
    )
    forecasts = collect_sorted_rows(jobs.forecast_category_sales(spark, folder))
    months = range(1, 13)
    assert [row[:3] for row in forecasts] == [
        (category, m, sales[category, 2023, m])
        for category in training_categories
        for m in months
    ]
    assert all(0 <= row[3] < math.inf for row in forecasts)
    if folder == sample:
        baseline = {
            category: sum(sales[category, 2022, month] for month in months) / 12
            for category in training_categories
        }
        baseline_error = sum(
            abs(actual - baseline[category]) for category, _, actual, _ in forecasts
        )
        assert sum(
            abs(float(actual) - forecast) for _, _, actual, forecast in forecasts
        ) < 0.9 * float(baseline_error)


@pytest.mark.parametrize("spike", [0, 2000])
def test_forecast_extrapolates_trend_and_seasonality(spark, tmp_path, spike):
    def get_line_sales(year, month):
        return (100 + 20 * (year - 2019)) * (3 if month == 12 else 1)

    dates = [
        (year, month) for year in range(2019, 2023) for month in range(1, 13)
    ] * 100 + [(2022, 3)] * spike
    facts = [
        make_fact(
            n,
            order_date_id=y * 10000 + m * 100 + 1,
            sales=Decimal(get_line_sales(y, m)),
        )
        for n, (y, m) in enumerate(dates)
    ]
    forecasts = collect_sorted_rows(
        jobs.forecast_category_sales(
            spark, write_tables(tmp_path, sales_fact=facts, **SINGLE_ROW_DIMENSIONS)
        )
    )
    assert [row[3] for row in forecasts] == pytest.approx(
        [100 * get_line_sales(2023, month) for month in range(1, 13)], rel=0.1
    )


@pytest.fixture(scope="module")
def other_future(small_sample, tmp_path_factory):
    """Return a factory that copies the small sample with one column changed for the holdout orders."""

    def build(column):
        rows = {
            table.name: pq.read_table(f"{small_sample}/{table}.parquet").to_pylist()
            for table in INPUT_TABLES
        }
        holdout = [
            row for row in rows["sales_fact"] if row["order_date_id"] >= HOLDOUT_DATE_ID
        ]
        for row in holdout:
            if column == "returned":
                rows["stg_returns"].append((row["order_id"], True))
            else:
                row[column] = holdout[0][column]
        return write_tables(tmp_path_factory.mktemp("future"), **rows)

    return build


@pytest.mark.parametrize(
    ("name", "changed", "shown"),
    [
        ("predict_line_profit", "profit", "profit"),
        ("predict_order_returns", "returned", "returned"),
        ("forecast_category_sales", "sales", "actual_sales"),
        ("recommend_products", "prod_id", "prod_id"),
    ],
)
def test_holdout_values_do_not_leak_into_predictions(
    spark, small_sample, other_future, name, changed, shown
):
    original, perturbed = (
        collect_sorted_rows(JOBS[name](spark, data_dir).drop(shown))
        for data_dir in (small_sample, other_future(changed))
    )
    assert original and original == [pytest.approx(row) for row in perturbed]
