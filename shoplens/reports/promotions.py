"""Promotion, discount and payment method reports."""

from datetime import date

from pyspark.sql import DataFrame

from shoplens.functions.frames import select_for_report
from shoplens.operators import promotions, sales
from shoplens.periods import TRAIN_END
from shoplens.reports.inputs import report
from shoplens.sources.dataset import Dataset


@report
def promo_usage(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compare promo and non-promo lines: gross for delivered training sales, net for all lines."""
    delivered_orders = sales.get_delivered_orders(data, train_end)
    return select_for_report(
        promotions.compute_promo_usage_by_scope(
            data.order_items, delivered_orders, data.products
        )
    )


@report
def promotion_performance(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Summarize training revenue, discount and profit by promotion type and top ten campaigns."""
    has_promo = "promo_id IS NOT NULL"
    promo_data = data.replace(order_items=data.order_items.where(has_promo))
    lines = sales.costed_lines(promo_data, train_end).where(has_promo)
    return select_for_report(promotions.promotion_performance(lines, data.promotions))


@report
def price_elasticity(data: Dataset) -> DataFrame:
    """Measure the demand, margin and profit response to each percentage discount by category."""
    return promotions.price_elasticity(_discount_response(data))


@report
def discount_scenarios(data: Dataset) -> DataFrame:
    """Project revenue and profit at four discount levels per category, with a recommendation."""
    return promotions.discount_scenarios(_discount_response(data))


@report
def payment_method_summary(data: Dataset) -> DataFrame:
    """Summarize usage, mean payment value and mean installments by payment method."""
    return promotions.summarize_payment_methods(data.payments)


def _discount_response(data: Dataset) -> DataFrame:
    if "discount_response" in data:
        return data.discount_response
    return promotions.delivered_discount_response(data)
