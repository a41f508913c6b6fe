"""Small synthetic shop datasets for tests. None of the rows or labels are real."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shoplens import Dataset
from shoplens.sources.schemas import RAW_SCHEMAS, REPORTED_SALES_SCHEMA

Records = Sequence[Mapping[str, object]]

STORED_SCHEMAS = {**RAW_SCHEMAS, "reported_sales": REPORTED_SALES_SCHEMA}


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dicts keyed by the given space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(name: str, rows: Records) -> pa.Table:
    """Build an Arrow table with the schema of the named raw table.

    Dates may be ISO strings and monetary values any numeric type. Omitted columns are null.
    """
    schema = to_arrow_schema(STORED_SCHEMAS[name])

    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        if pa.types.is_temporal(field.type) or pa.types.is_decimal(field.type):
            strings = [None if value is None else str(value) for value in values]
            return pa.array(strings, pa.string()).cast(field.type)
        return pa.array(values, field.type)

    return pa.table([build_column(field) for field in schema], schema=schema)


def table(spark: SparkSession, name: str, columns: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame with the schema of the named raw table."""
    return spark.createDataFrame(
        make_arrow_table(name, records(columns, *rows)), RAW_SCHEMAS[name]
    )


def make_dataset(spark: SparkSession, **tables: Records) -> Dataset:
    """Create an in-memory dataset. Omitted tables are empty."""

    def make_loader(name: str):
        arrow_table = make_arrow_table(name, tables.get(name, []))
        return lambda: spark.createDataFrame(arrow_table, RAW_SCHEMAS[name])

    return Dataset({name: make_loader(name) for name in RAW_SCHEMAS})


def write_shop(output_dir: Path, tables: Mapping[str, Records], files: int = 1) -> str:
    """Write a raw layer with `files` Parquet files per table. Omitted tables are empty."""
    for name in STORED_SCHEMAS:
        path = output_dir / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(files):
            arrow_table = make_arrow_table(name, tables.get(name, [])[part::files])
            pq.write_table(arrow_table, path / f"part-{part}.parquet")
    return str(output_dir)


# One instance of each data quality issue that cleaning handles, and no other issues.
DIRTY_SHOP = {
    "products": records("product_id cogs", (1, 8)),
    "customers": records("customer_id signup_date", (1, "2020-06-01")),
    "promotions": records("promo_id", ("P1",)),
    "shop_orders": records(
        "order_id order_date customer_id order_status",
        (1, "2020-01-05", 1, "cancelled"),
        (2, "2020-03-31", 1, "returned"),
    ),
    "order_items": records(
        "order_id line_no product_id quantity unit_price",
        (1, 1, 1, 1, 10),
        (1, 2, 1, 1, 12),
        (2, 1, 1, 1, 5),
    ),
    "payments": records("order_id payment_value", (1, 22)),
    "inventory": records(
        "snapshot_date product_id stock_on_hand fill_rate stockout_flag overstock_flag",
        ("2020-01-31", 1, 40, 1.0, 1, 1),
    ),
}


def generate_edge_case_shop(seed: int = 7, n_orders: int = 2500) -> dict[str, Records]:
    """Generate a shop dataset that satisfies only its primary key constraints.

    It has nulls in every nullable column, negative amounts, duplicates, orphan records, many ties
    and labels with special characters. Keys are skewed: one customer, zip, order and product each
    account for a third of the rows.
    """
    rng = random.Random(seed)

    def pick_or_null(*choices):
        return None if rng.random() < 0.06 else rng.choice(choices)

    def skewed_key(count: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randrange(-2, count + 3)

    def random_date(start_date: date = date(2019, 3, 30), span: int = 1380) -> date:
        return start_date + timedelta(rng.randrange(span))

    def random_event_date(order_id: int, span: int) -> date | None:
        return pick_or_null(
            random_date(
                (order_dates.get(order_id) or random_date()) - timedelta(2), span
            )
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = (
            rows + rng.choices(rows, k=len(rows) // 12) + [rows[0]] * (len(rows) // 20)
        )
        rng.shuffle(rows)
        return rows

    categories = (
        "Streetwear",
        "Office Wear",
        "office wear",
        "a.b`c",
        "Đồ 'bơi'",
        "${x}",
        "Unknown",
    )
    statuses = (
        "cancelled",
        "returned",
        "shipped",
        "pending",
        "Delivered",
        "cancelled ",
    )
    prices = ("0", "10", "10", "19.99", "25.5", "80", "0.0001", "249.9", "-5")
    titles = (
        "",
        " ",
        "null",
        "N/A",
        'a "b", c',
        "back\\",
        "two\r\nlines\n",
        " 😀 ",
        "#1",
        "\t",
    )
    products = [
        {
            "product_id": i,
            "product_name": pick_or_null("Vest", 'Coat, "long"', ""),
            "category": pick_or_null(*categories),
            "segment": pick_or_null("Premium", "Standard", "Active Wear", ""),
            "size": pick_or_null("S", "M", "L", "XL", "XXL"),
            "color": pick_or_null("red", "écru", "Red"),
            "price": pick_or_null(*prices),
            "cogs": pick_or_null("0", "5", "10", "12.345", "60"),
        }
        for i in range(40)
    ]
    customers = [
        {
            "customer_id": i,
            "zip": pick_or_null(skewed_key(12)),
            "signup_date": pick_or_null(random_date(date(2018, 6, 1), 1500)),
            "gender": pick_or_null("Female", "female", "Male", "Unknown"),
            "age_group": pick_or_null("18-24", "25-34", "<18", "Unknown"),
            "acquisition_channel": pick_or_null("ads", "social", "mail "),
        }
        for i in range(n_orders // 4)
    ]
    promotions = [
        {
            "promo_id": f"P{i}",
            "promo_name": pick_or_null(*(f"Sale {index}" for index in range(30))),
            "promo_type": pick_or_null("percentage", "percentage", "fixed"),
            "discount_value": pick_or_null(0.0, 10.0, 10.0, 12.5, -5.0),
            "start_date": pick_or_null(start := random_date()),
            "end_date": pick_or_null(
                random_date(start - timedelta(10), 90),
                random_date(start, 30),
                date(9999, 12, 31),
            ),
            "applicable_category": pick_or_null("Streetwear", None),
            "stackable_flag": pick_or_null(0, 1),
            "min_order_value": pick_or_null("0", "150"),
        }
        for i in range(20)
    ]
    postal_areas = [
        {
            "zip": i,
            "city": pick_or_null(f"City {i}", f"Ćity {i}"),
            "region": pick_or_null("West", "Central", "East"),
            "district": pick_or_null("Ward 1", "Ward 2"),
        }
        for i in range(13)
    ]
    orders = [
        {
            "order_id": i,
            "order_date": pick_or_null(order_date := random_date()),
            "customer_id": pick_or_null(skewed_key(len(customers))),
            "zip": pick_or_null(skewed_key(12)),
            "order_status": pick_or_null(*["delivered"] * 14, *statuses),
            "payment_method": pick_or_null("card", "cod", "wallet"),
            "device_type": pick_or_null("mobile", "desktop"),
            "order_source": pick_or_null("ads", "social", "direct"),
            "loaded_at": datetime.combine(
                random_date(order_date, rng.choice((1, 3, 120))), datetime.max.time()
            ),
        }
        for i in range(n_orders)
    ]
    orders[1] |= {"order_status": "delivered", "order_date": date(2020, 11, 11)}
    order_dates = {order["order_id"]: order["order_date"] for order in orders}
    lines = [
        {
            "order_id": skewed_key(n_orders),
            "line_no": i,
            "product_id": skewed_key(len(products)),
            "quantity": rng.choice((1, 1, 1, 1, 2, 2, 3, 9, 0, -1)),
            "unit_price": rng.choice(prices),
            "discount_amount": pick_or_null("0", "0", "2.5", "30", "-1"),
            "promo_id": pick_or_null(None, f"P{skewed_key(len(promotions))}"),
            "promo_id_2": pick_or_null(None, None, None, f"P{rng.randrange(22)}"),
        }
        for i in range(3 * n_orders)
    ]
    payments = [
        {
            "order_id": order_id,
            "payment_method": pick_or_null("card", "cod", ""),
            "payment_value": rng.choice(
                ("0", "50", "50", "-400", "9000", Decimal(order_id) / 8)
            ),
            "installments": pick_or_null(1, 3, 12),
        }
        for order_id in rng.sample(range(n_orders + 20), n_orders * 9 // 10)
    ]
    shipments = [
        {
            "order_id": order_id,
            "ship_date": random_event_date(order_id, 6),
            "delivery_date": random_event_date(order_id, rng.choice((12, 12, 130))),
            "shipping_fee": pick_or_null("0", "4.5", "12"),
        }
        for order_id in [1, *rng.sample(range(2, n_orders + 20), n_orders * 4 // 5)]
    ]
    returns = [
        {
            "return_id": f"R{i}",
            "order_id": line["order_id"],
            "product_id": rng.choice((line["product_id"], line["product_id"], 5)),
            "return_date": random_event_date(line["order_id"], 40),
            "return_reason": pick_or_null(
                "wrong_size", "WRONG_SIZE", "oversized", "defective", ""
            ),
            "return_quantity": pick_or_null(1, 2, 3, 4, -1),
            "refund_amount": pick_or_null("0", "19.99", "80"),
        }
        for i, line in enumerate(rng.sample(lines, n_orders // 5))
    ]
    reviews = [
        {
            "review_id": f"V{i}",
            "order_id": line["order_id"],
            "product_id": line["product_id"],
            "customer_id": pick_or_null(skewed_key(len(customers))),
            "review_date": random_event_date(line["order_id"], 40),
            "rating": pick_or_null(1, 2, 3, 4, 5),
            "review_title": pick_or_null(*titles),
        }
        for i, line in enumerate(rng.sample(lines, n_orders // 3))
    ]
    inventory = [
        {
            "snapshot_date": random_date(date(2019, 1, 1), 1500).replace(day=1)
            - timedelta(pick_or_null(1, 1) or 3),
            "product_id": skewed_key(len(products)),
            **{
                name: pick_or_null(0, 5, 40, -3)
                for name in ("stock_on_hand", "units_received", "units_sold")
            },
            "stockout_days": pick_or_null(0, 2, 30),
            "days_of_supply": pick_or_null(
                -1.0, 6.9, 7.0, 18.5, 30.0, 90.0, 227.5, 365.0, 9000.0
            ),
            "fill_rate": pick_or_null(-0.2, 0.93, 0.966, 0.97, 1.0, 1.2),
            "sell_through_rate": pick_or_null(0.0, 0.25, 1.0),
            **{
                name: pick_or_null(0, 0, 1, 1, 2)
                for name in ("stockout_flag", "overstock_flag", "reorder_flag")
            },
        }
        for _ in range(n_orders // 3)
    ]
    traffic = [
        {
            "traffic_date": random_date(),
            "traffic_source": pick_or_null("ads", "social", "direct"),
            **{
                name: pick_or_null(0, -4, rng.randrange(900))
                for name in ("sessions", "unique_visitors")
            },
            "page_views": pick_or_null(12, 4000),
            "bounce_rate": pick_or_null(-1.0, 33.7, rng.random(), rng.random()),
            "avg_session_duration_sec": pick_or_null(48.2, 1e-7),
        }
        for _ in range(n_orders)
    ]
    return {
        "products": products,
        "customers": customers,
        "promotions": promotions,
        "postal_areas": postal_areas,
        "shop_orders": orders,
        "order_items": add_duplicates(lines),
        "payments": payments,
        "shipments": add_duplicates(shipments),
        "order_returns": add_duplicates(returns),
        "reviews": add_duplicates(reviews),
        "inventory": add_duplicates(inventory),
        "web_traffic": add_duplicates(traffic),
        "reported_sales": [
            {
                "sales_date": sales_date,
                "revenue": pick_or_null("0.01", *prices),
                "cogs": pick_or_null("0", "-0.0101"),
            }
            for sales_date in sorted({random_date(span=1500) for _ in range(n_orders)})
        ],
    }
