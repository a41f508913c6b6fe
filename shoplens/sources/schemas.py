"""Schemas and keys of the shop's tables in the raw and cleaned layers.

Monetary columns are decimals, so sums and the ranks built on them do not depend on partitioning.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(38, 4)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMAS = {
    "products": build_schema(
        product_id=LONG,
        product_name=TEXT,
        category=TEXT,
        segment=TEXT,
        size=TEXT,
        color=TEXT,
        price=MONEY,
        cogs=MONEY,
    ),
    "customers": build_schema(
        customer_id=LONG,
        zip=LONG,
        signup_date=DATE,
        gender=TEXT,
        age_group=TEXT,
        acquisition_channel=TEXT,
    ),
    "promotions": build_schema(
        promo_id=TEXT,
        promo_name=TEXT,
        promo_type=TEXT,
        discount_value=DOUBLE,
        start_date=DATE,
        end_date=DATE,
        applicable_category=TEXT,
        promo_channel=TEXT,
        stackable_flag=INT,
        min_order_value=MONEY,
    ),
    "postal_areas": build_schema(zip=LONG, city=TEXT, region=TEXT, district=TEXT),
    "shop_orders": build_schema(
        order_id=LONG,
        order_date=DATE,
        customer_id=LONG,
        zip=LONG,
        order_status=TEXT,
        payment_method=TEXT,
        device_type=TEXT,
        order_source=TEXT,
        loaded_at=TimestampNTZType(),
    ),
    "order_items": build_schema(
        order_id=LONG,
        line_no=INT,
        product_id=LONG,
        quantity=INT,
        unit_price=MONEY,
        discount_amount=MONEY,
        promo_id=TEXT,
        promo_id_2=TEXT,
    ),
    "payments": build_schema(
        order_id=LONG, payment_method=TEXT, payment_value=MONEY, installments=INT
    ),
    "shipments": build_schema(
        order_id=LONG, ship_date=DATE, delivery_date=DATE, shipping_fee=MONEY
    ),
    "order_returns": build_schema(
        return_id=TEXT,
        order_id=LONG,
        product_id=LONG,
        return_date=DATE,
        return_reason=TEXT,
        return_quantity=INT,
        refund_amount=MONEY,
    ),
    "reviews": build_schema(
        review_id=TEXT,
        order_id=LONG,
        product_id=LONG,
        customer_id=LONG,
        review_date=DATE,
        rating=INT,
        review_title=TEXT,
    ),
    "inventory": build_schema(
        snapshot_date=DATE,
        product_id=LONG,
        stock_on_hand=INT,
        units_received=INT,
        units_sold=INT,
        stockout_days=INT,
        days_of_supply=DOUBLE,
        fill_rate=DOUBLE,
        sell_through_rate=DOUBLE,
        stockout_flag=INT,
        overstock_flag=INT,
        reorder_flag=INT,
    ),
    "web_traffic": build_schema(
        traffic_date=DATE,
        traffic_source=TEXT,
        sessions=LONG,
        unique_visitors=LONG,
        page_views=LONG,
        bounce_rate=DOUBLE,
        avg_session_duration_sec=DOUBLE,
    ),
}

# Daily sales as reported by accounting. A raw layer may provide this table as ``daily_sales``;
# otherwise, daily sales are aggregated from the order line items.
REPORTED_SALES_SCHEMA = build_schema(
    sales_date=DATE, revenue=MONEY_TOTAL, cogs=MONEY_TOTAL
)


def _extend_raw_schema(table_name: str, **extra_columns: DataType) -> StructType:
    return StructType(
        RAW_SCHEMAS[table_name].fields + build_schema(**extra_columns).fields
    )


CLEANED_SCHEMAS = {
    **RAW_SCHEMAS,
    "customers": _extend_raw_schema("customers", signup_date_original=DATE),
    "shop_orders": _extend_raw_schema(
        "shop_orders", is_unrefunded=INT, missing_return_data=INT, ghost_shipment=INT
    ),
    "order_items": build_schema(
        order_id=LONG,
        product_id=LONG,
        source_rows=LONG,
        quantity=LONG,
        unit_price=MONEY,
        discount_amount=MONEY_TOTAL,
        promo_id=TEXT,
        promo_id_2=TEXT,
    ),
    "inventory": _extend_raw_schema(
        "inventory", inventory_health_index=DOUBLE, dual_flag_anomaly=INT
    ),
    "daily_sales": build_schema(
        sales_date=DATE,
        month_start=DATE,
        revenue=MONEY_TOTAL,
        cogs=MONEY_TOTAL,
        gross_profit=MONEY_TOTAL,
        gross_margin=DOUBLE,
        is_loss_leader_day=INT,
    ),
}

LAYER_SCHEMAS = {"raw": RAW_SCHEMAS, "cleaned": CLEANED_SCHEMAS}

PRIMARY_KEYS = {
    "products": "product_id",
    "customers": "customer_id",
    "shop_orders": "order_id",
    "payments": "order_id",
    "postal_areas": "zip",
    "order_returns": "return_id",
    "reviews": "review_id",
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "product_id", "products"),
    ("order_items", "order_id", "shop_orders"),
    ("payments", "order_id", "shop_orders"),
    ("order_returns", "order_id", "shop_orders"),
    ("reviews", "order_id", "shop_orders"),
)
