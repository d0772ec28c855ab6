"""Tests for source data drift detection, using injected changes."""

from decimal import Decimal

from salesmart.plans.audit import check_load_drift
from tests.rows import make_fact, line, write_tables


def test_detects_drift_in_renamed_and_rescaled_values(spark, tmp_path):
    staged_lines = [
        line(1, category="Furnishings"),
        line(2, discount=Decimal(20)),
        line(3, discount=Decimal(20)),
        line(4),
    ]
    facts = [make_fact(1), make_fact(2, discount=Decimal("0.2"))]
    products = [(1, "P-1", "Chair", "Furniture", "Chairs", "Household")]
    data_dir = write_tables(
        tmp_path, stg_orders=staged_lines, sales_fact=facts, product_dim=products
    )
    drift = {
        row.attribute: row[1:] for row in check_load_drift(spark, data_dir).collect()
    }

    assert drift["category"] == (1, 0, 0.25, "Furnishings")
    assert drift["discount"] == (1, 1, 0.5, "0.20")
    assert drift["quantity"] == drift["segment"] == (0, 0, 0.0, None)
    assert drift["country"] == (1, 0, None, None)
