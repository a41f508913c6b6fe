"""Returns and delivery reports."""

from pyspark.sql import DataFrame

from shoplens.functions.frames import select_for_report
from shoplens.operators import fulfilment
from shoplens.reports.inputs import report
from shoplens.sources.dataset import Dataset


@report
def returns_by_category(data: Dataset) -> DataFrame:
    """Aggregate returns, sales value at risk, returned quantity and refunds by category."""
    return select_for_report(
        fulfilment.returns_by_category(
            data.order_returns, data.order_items, data.products
        )
    )


@report
def wrong_size_returns(data: Dataset) -> DataFrame:
    """Count units returned for size reasons, by product size."""
    return fulfilment.count_wrong_size_returns(data.order_returns, data.products)


@report
def rating_by_delivery_time(data: Dataset) -> DataFrame:
    """Summarize review ratings by delivery time."""
    return fulfilment.compute_rating_by_delivery_time(data.shipments, data.reviews)


@report
def region_performance(data: Dataset) -> DataFrame:
    """Summarize orders, paid revenue and delivery time by region."""
    return select_for_report(fulfilment.compute_region_performance(data))


@report
def shipping_fee_by_speed(data: Dataset) -> DataFrame:
    """Compute the order count and mean shipping fee per delivery speed band."""
    return fulfilment.shipping_fee_by_speed(data)
