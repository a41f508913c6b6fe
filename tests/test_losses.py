"""Test loss diagnosis on synthetic data against hand-calculated expected values."""

from datetime import date

import pytest
from pytest import approx

from shoplens.plans.diagnosis import diagnose_losses
from shoplens.sources.files import load_stored_table
from tests.comparison import collect_sorted_rows
from tests.made_up_shop import records, write_shop

FIRST, SECOND = date(2022, 5, 1), date(2022, 5, 2)

SHOP = {
    "products": records("product_id cogs", (1, 10), (2, None), (3, 0.1)),
    "shop_orders": records(
        "order_id order_date order_status",
        (1, FIRST, "delivered"),
        (2, FIRST, "shipped"),
        (3, FIRST, "delivered"),
        (4, SECOND, "returned"),
        (5, SECOND, "delivered"),
        (6, None, "delivered"),
        (7, FIRST, "delivered"),
        (8, FIRST, "cancelled"),
        (9, FIRST, "Delivered"),
        (10, FIRST, "delivered"),
    ),
    "order_items": records(
        "order_id line_no product_id quantity unit_price discount_amount",
        (1, 1, 1, 2, 8, 3),
        *[(2, 1, 1, 2, 8, 4)] * 2,
        (3, 1, 1, 1, 10, None),
        (3, 2, 1, 1, 10, None),
        (4, 1, 1, 1, 15, 0),
        (4, 2, 2, 1, 5, 0),
        (5, 1, 99, 1, 50, 0),
        (6, 1, 1, 1, 0, 0),
        (7, 1, 3, 1, 0.3, 0),
        (8, 1, 1, 1, 1, 0),
        (9, 1, 1, 1, 1, 0),
    ),
    "shipments": records(
        "order_id shipping_fee", (3, 3), (3, 3), (4, 10), (5, -1), (7, 0.2), (10, 9)
    ),
    "order_returns": records(
        "return_id order_id product_id refund_amount",
        ("R1", 4, 1, 4),
        ("R1", 4, 1, 4),
        ("R2", 4, 77, 4),
        ("R3", 5, 99, None),
    ),
}


@pytest.fixture(scope="module")
def diagnosed(spark, tmp_path_factory):
    raw_dir, output_dir = (tmp_path_factory.mktemp(name) for name in ("raw", "losses"))
    diagnose_losses(
        spark,
        write_shop(raw_dir / "earlier", {**SHOP, "shipments": []}),
        str(output_dir),
    )
    return (
        diagnose_losses(spark, write_shop(raw_dir / "now", SHOP), str(output_dir)),
        output_dir,
    )


def test_attributes_each_loss_to_first_matching_cause(diagnosed):
    assert collect_sorted_rows(diagnosed[0]) == [
        (1, FIRST, 16, 3, 20, 0, 0, -4, "pricing"),
        (2, FIRST, 16, 4, 20, 0, 0, -4, "promotion"),
        (3, FIRST, 20, 0, 20, 3, 0, -3, "shipping"),
        (4, SECOND, 20, 0, 10, 10, 8, -8, "returns"),
        (5, SECOND, 50, 0, 0, -1, 0, 51, None),
        (6, None, 0, 0, 10, 0, 0, -10, "pricing"),
        (7, FIRST, 0.3, 0, 0.1, 0.2, 0, 0, None),
    ]


def test_writes_losses_by_cause_and_loss_days(spark, diagnosed):
    def read_rows(name):
        return collect_sorted_rows(
            load_stored_table(spark, f"{diagnosed[1]}/{name}.parquet")
        )

    assert read_rows("losses_by_cause") == [
        ("pricing", 2, 14, approx(1400 / 29)),
        ("promotion", 1, 4, approx(400 / 29)),
        ("returns", 1, 8, approx(800 / 29)),
        ("shipping", 1, 3, approx(300 / 29)),
    ]
    assert read_rows("loss_days") == [(FIRST, 4, 3, -11, 4, 4, 3, 0)]
